SELECT month_start, DOUBLE(12 * mrr) AS arr FROM {schema}.company_revenue
ORDER BY month_start
