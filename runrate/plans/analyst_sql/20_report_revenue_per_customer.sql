SELECT month_start, mrr, active_customers, arpu
FROM revenue_per_customer
ORDER BY month_start;
