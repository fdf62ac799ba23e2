SELECT
    month_start, arr, nrr, grr, new_customers, cac_total, cac_per_customer,
    arpu, ltv, payback_period
FROM {schema}.monthly_summary
ORDER BY month_start
