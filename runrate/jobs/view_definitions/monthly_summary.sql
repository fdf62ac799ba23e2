-- Every company-wide figure from one pass over each raw table.
WITH active_months AS (
    SELECT *, DOUBLE(zeroifnull(lag(mrr) OVER (ORDER BY month_start))) AS beg_mrr
    FROM {schema}.company_revenue
),

signups AS (
    SELECT
        trunc(signup_date, 'month') AS month_start,
        count(DISTINCT customer_id) AS new_customers,
        DOUBLE(sum(CAST(cac AS DECIMAL(18, 2)))) AS cac_total
    FROM {customers}
    GROUP BY ALL
)

SELECT
    * EXCEPT (label),
    DOUBLE(12 * mrr) AS arr,
    IF(beg_mrr = 0, 0, try_divide(churn_mrr, beg_mrr)) AS churn_rate,
    IF(beg_mrr = 0, 0, 1 - churn_rate) AS grr,
    IF(beg_mrr = 0, 0, grr + try_divide(expansion_mrr - contraction_mrr, beg_mrr)) AS nrr,
    {gross_margin} AS gross_margin,
    arpu * gross_margin * IF(churn_rate = 0, {fallback_months}, try_divide(1, churn_rate)) AS ltv,
    try_divide(cac_total, new_customers) AS cac_per_customer,
    try_divide(cac_per_customer, arpu) * gross_margin AS payback_period
FROM {schema}.mrr_change
LEFT JOIN active_months USING (month_start)
LEFT JOIN signups USING (month_start)
