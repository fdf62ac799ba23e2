SELECT month_start, active_customers FROM {schema}.company_revenue
ORDER BY month_start
