"""Building blocks of the DuckDB SQL that the reports are tested against, as of 2025-06-15.

The SQL tests every subscription against every month and lists every account month by month. The
reports do neither, so agreement between the two says something.
"""

# Common table expressions over the raw tables. A query reads only those it names.
MONTH_END_CTES = """
WITH RECURSIVE calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), DATE '2025-06-01',
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT signup_date AS day FROM customers UNION ALL SELECT start_date FROM subscriptions)
),
held AS (
    SELECT * FROM calendar
    JOIN subscriptions ON last_day(month_start) BETWEEN start_date AND ifnull(end_date, 'infinity')
),
counted AS (
    SELECT * FROM held LEFT JOIN customers USING (customer_id)
),
company AS (
    SELECT month_start, sum(price_mrr) AS mrr, count(DISTINCT customer_id) AS active_customers,
           mrr / nullif(active_customers, 0) AS arpu
    FROM counted GROUP BY month_start
),
accounts AS (
    SELECT customer_id, min(signup_date) AS signup_date, min(segment) AS segment,
           min(acquisition_channel) AS acquisition_channel, min(cac) AS cac,
           date_trunc('month', min(signup_date))::DATE AS cohort_month
    FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
account_months AS (
    SELECT customer_id, month_start, sum(ifnull(price_mrr, 0)) AS mrr
    FROM held WHERE customer_id IS NOT NULL GROUP BY ALL
),
plan_months AS (
    SELECT customer_id, month_start, first(plan ORDER BY price_mrr DESC, plan) AS plan,
           sum(price_mrr) AS mrr
    FROM held WHERE customer_id IS NOT NULL AND plan IS NOT NULL AND price_mrr IS NOT NULL
    GROUP BY ALL
),
entries AS (
    SELECT mrr_events.*, date_trunc('month', event_date)::DATE AS month_start, movement,
           abs(delta_mrr) AS size
    FROM mrr_events
    LEFT JOIN (VALUES ('new', 1, 'new'), ('upgrade', 1, 'expansion'),
                      ('reactivation', 1, 'expansion'), ('downgrade', -1, 'contraction'),
                      ('churn', -1, 'churn')) AS rules(type, direction, movement)
        ON event_type = type AND sign(delta_mrr) = direction
)
"""

# The four movements of a group of ``entries``.
MOVEMENT_SUMS = """
    ifnull(sum(size) FILTER (movement = 'new'), 0) AS new_mrr,
    ifnull(sum(size) FILTER (movement = 'expansion'), 0) AS expansion_mrr,
    ifnull(sum(size) FILTER (movement = 'contraction'), 0) AS contraction_mrr,
    ifnull(sum(size) FILTER (movement = 'churn'), 0) AS churn_mrr
"""

COMPANY_CTES = f"""{MONTH_END_CTES},
movements AS (
    SELECT month_start, {MOVEMENT_SUMS}
    FROM calendar LEFT JOIN entries USING (month_start) GROUP BY month_start
),
retained AS (
    SELECT *, ifnull(lag(mrr) OVER (ORDER BY month_start), 0) AS beg_mrr
    FROM company JOIN movements USING (month_start)
),
rates AS (
    SELECT *,
           if(beg_mrr = 0, 0, churn_mrr / beg_mrr) AS churn_rate,
           if(beg_mrr = 0, 0, 1 - churn_rate) AS grr,
           if(beg_mrr = 0, 0, 1 + (expansion_mrr - contraction_mrr - churn_mrr) / beg_mrr) AS nrr
    FROM retained
),
signups AS (
    SELECT date_trunc('month', signup_date)::DATE AS month_start,
           count(DISTINCT customer_id) AS new_customers, sum(cac) AS cac_total
    FROM customers GROUP BY ALL
),
summary AS (
    SELECT *, 12 * mrr AS arr, cac_total / nullif(new_customers, 0) AS cac_per_customer,
           0.8 * arpu * if(churn_rate = 0, 60, 1 / churn_rate) AS ltv,
           cac_per_customer / nullif(arpu, 0) * 0.8 AS payback_period
    FROM calendar LEFT JOIN rates USING (month_start) LEFT JOIN signups USING (month_start)
)
"""

# The subscriptions after the whole change log has been applied.
CHANGED_SUBSCRIPTIONS = """
SELECT subscription_id, customer_id, plan, start_date, end_date, price_mrr
FROM subscriptions ANTI JOIN subscription_changes USING (subscription_id)
UNION ALL
SELECT subscription_id, customer_id, plan, start_date, end_date, price_mrr
FROM subscription_changes
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY change_id DESC) = 1
    AND op <> 'delete'
"""
