SELECT month_start, DOUBLE(mrr) AS mrr FROM {schema}.company_revenue
ORDER BY month_start
