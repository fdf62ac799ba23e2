SELECT
    month_start, new_customers, cac_total, cac_per_customer,
    arpu, gross_margin, churn_rate, ltv, payback_period
FROM {schema}.monthly_summary
ORDER BY month_start
