"""DuckDB SQL for the retention and cohort reports."""

from runrate.plans.common_sql import COMPANY_CTES, MONTH_END_CTES, MOVEMENT_SUMS

NRR_GRR = f"""{COMPANY_CTES}
SELECT month_start, beg_mrr::DOUBLE AS beg_mrr,
       COLUMNS('(expansion|contraction|churn)_mrr')::DOUBLE, grr, nrr, churn_rate
FROM rates
"""

RETENTION_TREND = f"""{COMPANY_CTES}
SELECT now.month_start, now.nrr, now.grr,
       now.nrr - was.nrr AS nrr_change, now.grr - was.grr AS grr_change
FROM rates AS now LEFT JOIN rates AS was ON was.month_start = now.month_start - INTERVAL 1 MONTH
"""

SEGMENT_RETENTION = f"""{MONTH_END_CTES},
opening AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, segment, sum(mrr) AS beg_mrr
    FROM account_months LEFT JOIN accounts USING (customer_id)
    WHERE month_start < '2025-06-01' GROUP BY ALL HAVING beg_mrr > 0
),
booked AS (
    SELECT * FROM entries LEFT JOIN accounts USING (customer_id) WHERE customer_id IS NOT NULL
),
moved AS (
    SELECT opening.*, {MOVEMENT_SUMS}
    FROM opening LEFT JOIN booked
        ON booked.month_start = opening.month_start
        AND booked.segment IS NOT DISTINCT FROM opening.segment
    GROUP BY ALL
)
SELECT month_start, segment, COLUMNS('(beg|expansion|contraction|churn)_mrr')::DOUBLE,
       1 - churn_mrr / beg_mrr AS grr,
       1 + (expansion_mrr - contraction_mrr - churn_mrr) / beg_mrr AS nrr
FROM moved
"""

TRAILING_RETENTION = f"""{MONTH_END_CTES},
pairs AS (
    SELECT (was.month_start + INTERVAL 12 MONTH)::DATE AS month_start, was.mrr AS earlier,
           greatest(now.mrr, 0) AS later
    FROM account_months AS was
    LEFT JOIN account_months AS now
        ON now.customer_id = was.customer_id
        AND now.month_start = was.month_start + INTERVAL 12 MONTH
    WHERE was.mrr > 0 AND was.month_start <= '2024-06-01'
)
SELECT month_start, count(*) AS base_customers, sum(earlier)::DOUBLE AS base_mrr,
       sum(later) / base_mrr AS nrr, sum(least(earlier, later)) / base_mrr AS grr,
       avg((later > 0)::INT) AS logo_retention
FROM pairs GROUP BY month_start
"""

LOGO_CHURN = f"""{MONTH_END_CTES},
visits AS (
    SELECT month_start,
           datediff('month', lag(month_start) OVER (PARTITION BY customer_id ORDER BY month_start),
                    month_start) AS months_since_last
    FROM account_months
),
counts AS (
    SELECT calendar.month_start, count(visits.month_start) AS end_customers,
           end_customers - count(months_since_last) AS first_time,
           count(*) FILTER (months_since_last > 1) AS returned,
           count(*) FILTER (months_since_last = 1) AS stayed,
           lag(end_customers, 1, 0) OVER (ORDER BY calendar.month_start) AS beg_customers
    FROM calendar LEFT JOIN visits ON visits.month_start = calendar.month_start
    WHERE calendar.month_start >= (SELECT min(month_start) FROM visits)
    GROUP BY calendar.month_start
)
SELECT month_start, beg_customers, first_time, returned, beg_customers - stayed AS lost,
       end_customers, lost / nullif(beg_customers, 0) AS logo_churn_rate
FROM counts
"""

SURVIVAL_CURVE = f"""{MONTH_END_CTES},
first_stay AS (
    SELECT customer_id, month_start, row_number() OVER months AS tenure
    FROM account_months
    WINDOW months AS (PARTITION BY customer_id ORDER BY month_start)
    QUALIFY datediff('month', min(month_start) OVER months, month_start) = tenure - 1
),
outcomes AS (
    SELECT *, tenure = max(tenure) OVER (PARTITION BY customer_id) AS is_last FROM first_stay
)
SELECT segment, tenure, count(*) AS at_risk, count(*) FILTER (is_last) AS lost,
       product(1 - lost / at_risk) OVER (PARTITION BY segment ORDER BY tenure) AS survival
FROM outcomes LEFT JOIN accounts USING (customer_id)
WHERE month_start < '2025-06-01'
GROUP BY segment, tenure
"""

PLAN_MIGRATION = f"""{MONTH_END_CTES},
was AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start)
    FROM plan_months WHERE month_start < '2025-06-01'
)
SELECT month_start, was.plan AS from_plan, now.plan AS to_plan, count(*) AS movers,
       ifnull(sum(was.mrr), 0)::DOUBLE AS mrr_before, ifnull(sum(now.mrr), 0)::DOUBLE AS mrr_after
FROM was FULL JOIN plan_months AS now USING (customer_id, month_start)
WHERE was.plan IS DISTINCT FROM now.plan
GROUP BY ALL
"""

RETENTION_COHORTS = f"""{MONTH_END_CTES},
triangle AS (
    SELECT date_trunc('month', customers.signup_date)::DATE AS cohort_month,
           datediff('month', customers.signup_date, month_start) AS months_since_signup,
           sum(price_mrr)::DOUBLE AS cohort_mrr
    FROM counted JOIN customers USING (customer_id)
    WHERE months_since_signup >= 0 GROUP BY 1, 2
)
SELECT *,
       max(cohort_mrr) FILTER (months_since_signup = 0) OVER (PARTITION BY cohort_month)
           AS beg_cohort_mrr,
       cohort_mrr / nullif(beg_cohort_mrr, 0) AS retention_rate
FROM triangle
"""

# One row per account and month since signup, with its MRR if it is active in that month.
COHORT_MEMBER_TABLES = f"""{MONTH_END_CTES},
member_months AS (
    SELECT *, datediff('month', cohort_month, month_start) AS age
    FROM accounts JOIN calendar ON month_start >= cohort_month
    LEFT JOIN account_months USING (customer_id, month_start)
),
channel_ages AS (
    SELECT cohort_month, acquisition_channel, age, count(*) AS cohort_size,
           ifnull(sum(cac), 0) AS cost, ifnull(sum(mrr), 0) AS mrr
    FROM member_months GROUP BY ALL
)
"""

LOGO_COHORTS = f"""{COHORT_MEMBER_TABLES}
SELECT cohort_month, age AS months_since_signup, count(*) AS cohort_size,
       count(mrr) AS active_customers, active_customers / cohort_size AS retention_rate
FROM member_months GROUP BY cohort_month, age
"""

CHANNEL_COHORT_MATRIX = f"""{COHORT_MEMBER_TABLES},
series AS (
    SELECT cohort_month, acquisition_channel, cohort_size, list(mrr ORDER BY age) AS by_age,
           if(by_age[1] > 0, by_age[1], NULL) AS base
    FROM channel_ages GROUP BY 1, 2, 3
)
SELECT cohort_month, acquisition_channel, cohort_size, by_age[1]::DOUBLE AS base_mrr,
       by_age[2] / base AS m1, by_age[4] / base AS m3, by_age[7] / base AS m6,
       by_age[13] / base AS m12, by_age[25] / base AS m24
FROM series
"""
