-- Revenue leads: a group's signups show only in months in which it has something active.
WITH signups AS (
    SELECT
        trunc(signup_date, 'month') AS month_start,
        {label} AS label,
        count(*) AS accounts,
        DOUBLE(sum(CAST(cac AS DECIMAL(18, 2)))) AS cost
    FROM {customers}
    GROUP BY ALL
),

groups AS (
    SELECT * FROM {schema}.{revenue} LEFT JOIN signups USING (month_start, label)
)

SELECT
    month_start,
    label AS {label},
    DOUBLE(12 * mrr) AS {prefix}_arr,
    IF(label IS NULL, NULL, arpu) AS {prefix}_arpu,
    zeroifnull(accounts) AS new_customers,
    zeroifnull(cost) AS total_cac,
    cost / accounts AS cac_per_customer
FROM {schema}.date_spine
LEFT JOIN groups USING (month_start)
ORDER BY month_start, {label} NULLS LAST
