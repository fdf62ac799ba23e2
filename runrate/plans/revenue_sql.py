"""DuckDB SQL for the revenue reports."""

from runrate.plans.accounts_sql import CUSTOMER_MRR_MOVEMENTS
from runrate.plans.common_sql import COMPANY_CTES, MONTH_END_CTES

DATE_SPINE = f"{MONTH_END_CTES} SELECT month_start FROM calendar"

MRR_EXTENSION = f"""{MONTH_END_CTES}
SELECT month_start, last_day(month_start) AS month_end, subscription_id, customer_id, segment,
       acquisition_channel, plan, price_mrr::DOUBLE AS price_mrr
FROM counted
"""

MRR = f"{MONTH_END_CTES} SELECT month_start, mrr::DOUBLE AS mrr FROM company"

ARR = f"{MONTH_END_CTES} SELECT month_start, (12 * mrr)::DOUBLE AS arr FROM company"

ACTIVE_CUSTOMERS = f"{MONTH_END_CTES} SELECT month_start, active_customers FROM company"

MRR_CHANGE = (
    f"{COMPANY_CTES} SELECT month_start, COLUMNS('_mrr')::DOUBLE FROM movements"
)

ARR_CHANGE = f"""{COMPANY_CTES}
SELECT month_start, (12 * COLUMNS('(.*)_mrr'))::DOUBLE AS '\\1_arr' FROM movements
"""

ARR_REVENUE_BRIDGE = f"""
SELECT changes.month_start, ifnull(opening.arr, 0) AS beg_arr, new_arr, expansion_arr,
       contraction_arr, churn_arr, closing.arr AS end_arr
FROM ({ARR_CHANGE}) AS changes
LEFT JOIN ({ARR}) AS closing ON closing.month_start = changes.month_start
LEFT JOIN ({ARR}) AS opening ON opening.month_start = changes.month_start - INTERVAL 1 MONTH
"""

ARR_WATERFALL = f"""
WITH bars AS (
    SELECT month_start, unnest(range(1, 7)) AS step_order,
           unnest(['opening', 'new', 'expansion', 'contraction', 'churn', 'closing']) AS step,
           unnest([beg_arr, new_arr, expansion_arr, 0 - contraction_arr, 0 - churn_arr, end_arr])
               AS amount
    FROM ({ARR_REVENUE_BRIDGE})
)
SELECT *, sum(if(step = 'closing', 0, amount::DECIMAL(38, 2)))
              OVER (PARTITION BY month_start ORDER BY step_order)::DOUBLE AS running_total
FROM bars
"""

REVENUE_TREND = f"""{MONTH_END_CTES}
SELECT now.month_start, now.mrr::DOUBLE AS mrr, (12 * now.mrr)::DOUBLE AS arr,
       (now.mrr - was.mrr) / nullif(was.mrr, 0) AS growth_rate
FROM company AS now LEFT JOIN company AS was ON was.month_start = now.month_start - INTERVAL 1 MONTH
"""

REVENUE_BY_DIMENSION = f"""{MONTH_END_CTES}
SELECT month_start, plan, segment, sum(price_mrr)::DOUBLE AS mrr,
       (12 * sum(price_mrr))::DOUBLE AS arr, count(DISTINCT customer_id) AS active_customers,
       mrr / nullif(active_customers, 0) AS arpu
FROM counted GROUP BY month_start, plan, segment
"""

REVENUE_CUBE = f"""{MONTH_END_CTES}
SELECT month_start, grouping(segment, acquisition_channel, plan) AS rolled_up,
       segment, acquisition_channel, plan, sum(price_mrr)::DOUBLE AS mrr,
       count(DISTINCT customer_id) AS active_customers, mrr / nullif(active_customers, 0) AS arpu
FROM counted GROUP BY month_start, CUBE (segment, acquisition_channel, plan)
"""

DAILY_MRR = """
WITH days AS (
    SELECT unnest(generate_series(min(start_date), DATE '2025-06-15', INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM subscriptions
)
SELECT calendar_date, count(start_date) AS live_subscriptions,
       ifnull(sum(price_mrr), 0)::DOUBLE AS mrr, count(DISTINCT customer_id) AS active_customers
FROM days
LEFT JOIN subscriptions
    ON calendar_date >= start_date AND calendar_date <= ifnull(end_date, 'infinity')
GROUP BY calendar_date
"""

RECOGNIZED_REVENUE = f"""
SELECT date_trunc('month', calendar_date)::DATE AS month_start, count(*) AS days,
       sum(mrr / day(last_day(calendar_date))) AS revenue
FROM ({DAILY_MRR}) WHERE live_subscriptions > 0 GROUP BY 1
"""

TOP_CUSTOMERS = f"""{MONTH_END_CTES}
SELECT month_start, segment, row_number() OVER (peers ORDER BY mrr DESC, customer_id) AS place,
       customer_id, mrr::DOUBLE AS mrr, mrr / sum(mrr) OVER peers AS mrr_share
FROM account_months LEFT JOIN accounts USING (customer_id)
WHERE mrr > 0
WINDOW peers AS (PARTITION BY month_start, segment)
QUALIFY place <= 10
"""

REVENUE_CONCENTRATION = f"""{MONTH_END_CTES},
ranked AS (
    SELECT month_start, mrr AS x, row_number() OVER (month ORDER BY mrr) AS i,
           count(*) OVER month AS n, sum(mrr) OVER month AS total
    FROM account_months WHERE mrr > 0
    WINDOW month AS (PARTITION BY month_start)
)
SELECT month_start, n AS paying_customers, total::DOUBLE AS mrr,
       sum(x) FILTER (i > n - ceil(n / 100)) / total AS top1_share,
       sum(x) FILTER (i > n - ceil(n / 10)) / total AS top10_share,
       sum((x / total) ** 2) AS hhi, sum((2 * i - n - 1) * x) / (n * total) AS gini
FROM ranked GROUP BY month_start, n, total
"""

MRR_AS_REPORTED = """
WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE - 1, max(changed_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS known_on
    FROM subscription_changes
),
deciding AS (
    FROM days JOIN subscription_changes ON changed_at::DATE <= known_on
    QUALIFY row_number() OVER (PARTITION BY known_on, subscription_id ORDER BY change_id DESC) = 1
),
states AS (
    FROM (FROM days, subscriptions) ANTI JOIN deciding USING (known_on, subscription_id)
    UNION ALL BY NAME
    FROM deciding WHERE op <> 'delete'
),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), DATE '2025-06-01',
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM states
),
totals AS (
    SELECT known_on, month_start, sum(price_mrr) AS mrr
    FROM calendar
    JOIN states ON last_day(month_start) BETWEEN start_date AND ifnull(end_date, 'infinity')
    LEFT JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT known_on, month_start, ifnull(now.mrr, 0)::DOUBLE AS mrr,
       (ifnull(now.mrr, 0) - ifnull(was.mrr, 0))::DOUBLE AS restated_by
FROM totals AS now
FULL JOIN (SELECT * REPLACE (known_on + 1 AS known_on) FROM totals) AS was
    USING (known_on, month_start)
WHERE known_on IN (FROM days) AND known_on - 1 IN (FROM days)
"""

PRICE_VOLUME_MIX = f"""
WITH rises AS (
    FROM ({CUSTOMER_MRR_MOVEMENTS}) WHERE movement IN ('expansion', 'reactivation')
),
moved AS (
    SELECT customer_id, month_start, plan, ifnull(price_mrr, 0) AS price,
           (last_day(month_start) BETWEEN start_date AND ifnull(end_date, 'infinity'))::INT
           - (month_start - 1 BETWEEN start_date AND ifnull(end_date, 'infinity'))::INT AS side
    FROM rises JOIN subscriptions USING (customer_id) WHERE side <> 0
),
by_plan AS (
    SELECT customer_id, month_start, side, avg(price) OVER own_side AS price,
           row_number() OVER own_side <= count(*) OVER both_sides - count(*) OVER own_side AS paired
    FROM moved
    WINDOW both_sides AS (PARTITION BY customer_id, month_start, plan),
           own_side AS (PARTITION BY customer_id, month_start, plan, side)
),
effects AS (
    SELECT month_start, side * price AS amount, 'price' AS effect FROM by_plan WHERE paired
    UNION ALL
    SELECT month_start, side * avg(price) OVER own_side,
           if(row_number() OVER own_side <= count(*) OVER both_sides - count(*) OVER own_side,
              'plan', 'volume')
    FROM by_plan WHERE NOT paired
    WINDOW both_sides AS (PARTITION BY customer_id, month_start),
           own_side AS (PARTITION BY customer_id, month_start, side)
)
FROM (
    SELECT month_start, count(*) AS expanding_customers, sum(end_mrr - beg_mrr) AS expansion_mrr
    FROM rises GROUP BY ALL
)
JOIN (
    SELECT month_start, sum(if(effect = 'price', amount, 0)) AS price_effect,
           sum(if(effect = 'plan', amount, 0)) AS plan_effect,
           sum(if(effect = 'volume', amount, 0)) AS volume_effect
    FROM effects GROUP BY ALL
) USING (month_start)
"""
