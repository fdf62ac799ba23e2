WITH earliest AS (
    SELECT trunc(min(day), 'month') AS first_month
    FROM (
        SELECT DATE(signup_date) AS day FROM {customers}
        UNION ALL
        SELECT DATE(start_date) FROM {subscriptions}
    )
)

SELECT explode(sequence(first_month, {as_of}, INTERVAL 1 MONTH)) AS month_start
FROM earliest
WHERE first_month <= {as_of}
ORDER BY month_start
