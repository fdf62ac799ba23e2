SELECT
    month_start,
    12 * new_mrr AS new_arr,
    12 * expansion_mrr AS expansion_arr,
    12 * contraction_mrr AS contraction_arr,
    12 * churn_mrr AS churn_arr
FROM {schema}.mrr_change
ORDER BY month_start
