-- Revenue and customers per month and label. Revenue counts once per row of its customer.
WITH listed AS (
    SELECT customer_id, {label} AS label, count(*) AS copies
    FROM {customers}
    GROUP BY ALL
),

runs AS (
    SELECT
        label,
        month_start AS first_month,
        add_months(lead(month_start) OVER months, -1) AS last_month,
        sum(sum(live)) OVER months AS live_rows,
        sum(sum(priced)) OVER months AS priced_rows,
        sum(sum(mrr * coalesce(copies, 1))) OVER months AS total,
        sum(sum(arrivals)) OVER months AS active_customers
    FROM {schema}.account_steps
    LEFT JOIN listed USING (customer_id)
    GROUP BY label, month_start
    WINDOW months AS (PARTITION BY label ORDER BY month_start)
)

SELECT
    explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month_start,
    label,
    IF(priced_rows > 0, total, NULL) AS mrr,
    active_customers,
    try_divide(DOUBLE(IF(priced_rows > 0, total, NULL)), active_customers) AS arpu
FROM runs
WHERE live_rows > 0
