-- The rows of the largest accounts are salted, so that no task has to expand one of them alone.
WITH hot AS (
    SELECT customer_id AS hot_id, INT(4 * count(*) / {hot_key_rows}) AS salts
    FROM {subscriptions}
    GROUP BY customer_id
    HAVING count(*) > {hot_key_rows}
    ORDER BY salts DESC, hot_id
    LIMIT {most_hot_keys}
),

spans AS (
    SELECT /*+ BROADCAST(hot) */
        spans.*, pmod(hash(subscription_id, first_month, stop_month), coalesce(salts, 1)) AS salt
    FROM {schema}.subscription_spans AS spans
    LEFT JOIN hot ON customer_id <=> hot_id
),

labels AS (
    SELECT /*+ BROADCAST(hot) */
        customer_id, segment, acquisition_channel,
        explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
    FROM {customers}
    LEFT JOIN hot ON customer_id <=> hot_id
)

SELECT
    month_start,
    last_day(month_start) AS month_end,
    subscription_id,
    customer_id,
    segment,
    acquisition_channel,
    plan,
    DOUBLE(price_mrr) AS price_mrr
FROM spans
LEFT JOIN labels USING (customer_id, salt)
LATERAL VIEW explode(sequence(first_month, date_sub(stop_month, 1), INTERVAL 1 MONTH)) AS month_start
