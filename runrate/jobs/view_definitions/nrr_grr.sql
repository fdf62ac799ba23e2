SELECT month_start, beg_mrr, expansion_mrr, contraction_mrr, churn_mrr, grr, nrr, churn_rate
FROM {schema}.monthly_summary
WHERE active_customers IS NOT NULL
ORDER BY month_start
