CREATE OR REPLACE VIEW revenue_per_customer AS
SELECT month_start, mrr, active_customers, try_divide(mrr, active_customers) AS arpu
FROM mrr
JOIN active_customers USING (month_start);
