-- Each subscription with the months on whose last day it is active: first_month up to stop_month.
SELECT *
FROM (
    SELECT
        subscription_id,
        customer_id,
        plan,
        CAST(price_mrr AS DECIMAL(18, 2)) AS price_mrr,
        add_months(trunc(start_date, 'month'), INT(start_date > last_day(start_date))) AS first_month,
        trunc(least(date_add(end_date, 1), add_months({as_of}, 1)), 'month') AS stop_month
    FROM {subscriptions}
)
WHERE first_month < stop_month
