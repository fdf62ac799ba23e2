"""DuckDB SQL for the unit economics reports."""

from runrate.plans.common_sql import COMPANY_CTES, MONTH_END_CTES
from runrate.plans.retention_sql import COHORT_MEMBER_TABLES

KPI = f"""{COMPANY_CTES}
SELECT month_start, arr::DOUBLE AS arr, nrr, grr, new_customers, cac_total::DOUBLE AS cac_total,
       cac_per_customer, arpu, ltv, payback_period
FROM summary
"""

KPI_HEALTH = f"""
SELECT month_start, arr, nrr, cac_per_customer, ltv, arpu, payback_period,
       nrr > 1 AS nrr_ok, payback_period <= 8 AS payback_ok
FROM ({KPI})
"""

CAC_LTV = f"""{COMPANY_CTES}
SELECT month_start, new_customers, cac_total::DOUBLE AS cac_total, cac_per_customer, arpu,
       0.8::DOUBLE AS gross_margin, churn_rate, ltv, payback_period
FROM summary
"""

_KPI_BY_LABEL = """,
earned AS (
    SELECT month_start, {label}, sum(price_mrr) AS mrr, count(DISTINCT customer_id) AS active
    FROM calendar LEFT JOIN counted USING (month_start) GROUP BY ALL
)
SELECT month_start, earned.{label}, (12 * mrr)::DOUBLE AS {prefix}_arr,
       if(earned.{label} IS NULL, NULL, mrr / active) AS {prefix}_arpu,
       count(signup_date) AS new_customers, ifnull(sum(cac), 0)::DOUBLE AS total_cac,
       sum(cac) / new_customers AS cac_per_customer
FROM earned LEFT JOIN customers
    ON customers.{label} = earned.{label} AND date_trunc('month', signup_date) = month_start
GROUP BY month_start, earned.{label}, mrr, active
"""

SEGMENT_KPI = MONTH_END_CTES + _KPI_BY_LABEL.format(label="segment", prefix="segment")

CHANNEL_KPI = MONTH_END_CTES + _KPI_BY_LABEL.format(
    label="acquisition_channel", prefix="ch"
)

GROWTH_EFFICIENCY = f"""{COMPANY_CTES},
months AS (SELECT * FROM movements LEFT JOIN signups USING (month_start))
SELECT calendar.month_start,
       sum(new_mrr + expansion_mrr) / nullif(sum(contraction_mrr + churn_mrr), 0) AS quick_ratio,
       (12 * sum(new_mrr + expansion_mrr - contraction_mrr - churn_mrr))::DOUBLE AS net_new_arr,
       ifnull(sum(cac_total), 0)::DOUBLE AS cac_total,
       net_new_arr / nullif(sum(cac_total), 0) AS arr_per_cac
FROM calendar JOIN months
    ON datediff('month', months.month_start, calendar.month_start) BETWEEN 0 AND 2
GROUP BY calendar.month_start
"""

LTV_SENSITIVITY = f"""{COMPANY_CTES},
scenarios AS (
    SELECT *, unnest([70, 70, 80, 80, 90, 90])::BIGINT AS gross_margin_pct,
           unnest([36, 60, 36, 60, 36, 60])::BIGINT AS fallback_months
    FROM summary SEMI JOIN company USING (month_start)
)
SELECT month_start, gross_margin_pct, fallback_months,
       gross_margin_pct / 100 * arpu
           * if(0 IN (beg_mrr, churn_mrr), fallback_months, beg_mrr / churn_mrr) AS ltv,
       cac_per_customer / nullif(arpu, 0) * gross_margin_pct / 100 AS payback_period,
       cac_per_customer / nullif(arpu * gross_margin_pct / 100, 0) AS margin_payback
FROM scenarios
"""

CHANNEL_UNIT_ECONOMICS = f"""{MONTH_END_CTES},
facts AS (
    SELECT customer_id, month_start, mrr FROM account_months
    UNION ALL BY NAME
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, mrr AS opening
    FROM account_months
    UNION ALL BY NAME
    SELECT customer_id, month_start, size AS churn
    FROM entries WHERE movement = 'churn' AND customer_id IS NOT NULL
    UNION ALL BY NAME
    SELECT customer_id, cohort_month AS month_start, ifnull(cac, 0) AS cost FROM accounts
)
SELECT month_start, acquisition_channel, sum(mrr) / count(mrr) AS arpu,
       if(sum(opening) > 0, ifnull(sum(churn), 0) / sum(opening), 0) AS churn_rate,
       0.8 * arpu * if(churn_rate = 0, 60, 1 / churn_rate) AS ltv,
       sum(cost) / count(cost) AS cac_per_customer,
       if(cac_per_customer > 0, ltv / cac_per_customer, NULL) AS ltv_to_cac
FROM facts LEFT JOIN accounts USING (customer_id)
GROUP BY month_start, acquisition_channel HAVING count(mrr) > 0
"""

COHORT_PAYBACK = f"""{COHORT_MEMBER_TABLES},
running AS (
    SELECT *, 0.8 * sum(mrr) OVER (PARTITION BY cohort_month, acquisition_channel ORDER BY age)
                  AS earned
    FROM channel_ages
)
SELECT cohort_month, acquisition_channel, cost::DOUBLE AS cac_total,
       arg_max(earned, age)::DOUBLE AS margin_to_date,
       min(age) FILTER (10 * earned >= 10 * cost) AS payback_age
FROM running GROUP BY ALL
"""

# Solve by bisection on the log of the return factor, with bounds well outside the data's range.
COHORT_IRR = f"""{COHORT_MEMBER_TABLES},
search AS (
    SELECT cohort_month, acquisition_channel, cost::DOUBLE AS cac_total,
           list({{'months': age + 1, 'margin': 0.8 * mrr::DOUBLE}}) AS flows,
           -64::DOUBLE AS low, 64::DOUBLE AS half
    FROM channel_ages WHERE cost > 0 AND mrr > 0 GROUP BY 1, 2, 3
    UNION ALL
    SELECT cohort_month, acquisition_channel, cac_total, flows,
           if(list_sum([f.margin * exp(least(-f.months * (low + half), 600)) FOR f IN flows])
                  >= cac_total, low + half, low),
           half / 2
    FROM search WHERE half > 1e-15
)
SELECT cohort_month, acquisition_channel, cac_total, exp(max(low)) AS return_factor
FROM search GROUP BY ALL
"""

SIGNUP_ACTIVATION = f"""{MONTH_END_CTES},
waits AS (
    SELECT *, (SELECT min(greatest(start_date - signup_date, 0)) FROM subscriptions
               WHERE subscriptions.customer_id = accounts.customer_id AND price_mrr > 0
                 AND start_date <= least(end_date, DATE '2025-06-15')) AS wait
    FROM accounts WHERE signup_date IS NOT NULL
)
SELECT cohort_month, acquisition_channel, count(*) AS signups, count(wait) AS activated,
       count(*) FILTER (wait <= 30) AS activated_30d, median(wait)::DOUBLE AS median_wait,
       ifnull(sum(cac) FILTER (wait IS NULL), 0)::DOUBLE AS unactivated_cac
FROM waits GROUP BY ALL
"""

# Sum discounted margin over the next 3,000 months; later months have a total weight below 1e-11.
PLAN_LIFETIME_VALUE = f"""{MONTH_END_CTES},
plans AS MATERIALIZED (
    SELECT plan, count(*) AS customer_months, sum(mrr) / count(*) AS arpu
    FROM plan_months GROUP BY plan
),
moves AS MATERIALIZED (
    SELECT was.plan, now.plan AS next_plan,
           count(*) / sum(count(*)) OVER (PARTITION BY was.plan) AS share
    FROM plan_months AS was
    LEFT JOIN plan_months AS now
        ON now.customer_id = was.customer_id
        AND now.month_start = was.month_start + INTERVAL 1 MONTH
    WHERE was.month_start < '2025-06-01' GROUP BY was.plan, now.plan
),
ahead AS (
    SELECT plan, 0 AS months, 0.8 * arpu AS margin FROM plans
    UNION ALL
    SELECT moves.plan, months + 1, sum(0.99 * share * margin)
    FROM moves JOIN ahead ON ahead.plan = next_plan
    WHERE months < 3000 GROUP BY moves.plan, months
)
SELECT plan, customer_months, arpu, sum(margin) AS ltv
FROM plans JOIN ahead USING (plan) GROUP BY ALL
"""

BLENDED_CAC = """
WITH counted AS (
    FROM ad_spend
    QUALIFY row_number() OVER (PARTITION BY campaign_id, spend_date
                               ORDER BY exported_at DESC, spend DESC NULLS LAST) = 1
),
facts AS (
    SELECT spend_date AS day, acquisition_channel, spend
    FROM counted LEFT JOIN ad_campaigns USING (campaign_id)
    UNION ALL BY NAME
    SELECT signup_date AS day, acquisition_channel, cac, 1 AS signup FROM customers
),
channels AS (
    SELECT date_trunc('month', day)::DATE AS month_start, acquisition_channel,
           ifnull(sum(spend), 0)::DOUBLE AS total_spend, count(signup) AS new_customers,
           ifnull(sum(cac), 0)::DOUBLE AS total_cac,
           total_spend / nullif(new_customers, 0) AS spend_per_customer,
           sum(cac) / nullif(new_customers, 0) AS cac_per_customer
    FROM facts WHERE day < '2025-07-01' GROUP BY month_start, acquisition_channel
)
SELECT *, sum(total_spend) OVER same_month / nullif(sum(new_customers) OVER same_month, 0)
           AS blended_cac
FROM channels WINDOW same_month AS (PARTITION BY month_start)
"""
