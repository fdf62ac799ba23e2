-- Per account and month, the change in its subscriptions, its revenue and its being a customer.
WITH steps AS (
    SELECT
        customer_id,
        month_start,
        sum(direction) AS live,
        sum(IF(price_mrr IS NULL, 0, direction)) AS priced,
        sum(direction * price_mrr) AS mrr
    FROM {schema}.subscription_spans
    LATERAL VIEW stack(2, first_month, 1, stop_month, -1) edges AS month_start, direction
    GROUP BY customer_id, month_start
),

levels AS (
    SELECT *, sum(live) OVER (PARTITION BY customer_id ORDER BY month_start) AS live_after
    FROM steps
)

SELECT
    * EXCEPT (live_after),
    IF(customer_id IS NULL, 0, INT(live_after > 0) - INT(live_after > live)) AS arrivals
FROM levels
