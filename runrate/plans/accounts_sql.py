"""DuckDB SQL for the account reports."""

from runrate.plans.common_sql import MONTH_END_CTES

DEDUPE_CUSTOMERS = """
WITH ranked AS (
    SELECT * REPLACE (cac::DOUBLE AS cac),
           row_number() OVER (ORDER BY signup_date, segment, acquisition_channel, cac) AS place
    FROM customers WHERE customer_id IS NOT NULL
)
SELECT customer_id, arg_min(COLUMNS(* EXCLUDE (customer_id, place)), place),
       count(*) AS source_rows,
       greatest(count(DISTINCT signup_date), count(DISTINCT segment),
                count(DISTINCT acquisition_channel), count(DISTINCT cac)) > 1 AS conflicting
FROM ranked GROUP BY customer_id
"""

CUSTOMER_MRR_MOVEMENTS = f"""{MONTH_END_CTES},
was AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start)
    FROM account_months WHERE month_start < '2025-06-01'
),
changes AS (
    SELECT customer_id, month_start, ifnull(was.mrr, 0)::DOUBLE AS beg_mrr,
           ifnull(now.mrr, 0)::DOUBLE AS end_mrr
    FROM was FULL JOIN account_months AS now USING (customer_id, month_start)
    WHERE beg_mrr <> end_mrr
)
SELECT *,
       CASE WHEN month_start = min(month_start) FILTER (end_mrr > 0) OVER (PARTITION BY customer_id)
                THEN 'new'
            WHEN (beg_mrr > 0) <> (end_mrr > 0) THEN if(end_mrr > 0, 'reactivation', 'churn')
            ELSE if(end_mrr > beg_mrr, 'expansion', 'contraction') END AS movement
FROM changes
"""

CUSTOMER_VALUE = f"""{MONTH_END_CTES},
ids AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM subscriptions)
SELECT customer_id, min(month_start) AS first_month, max(month_start) AS last_month,
       count(month_start) AS active_months, ifnull(sum(mrr), 0)::DOUBLE AS revenue,
       ifnull(sum(mrr) FILTER (month_start = '2025-06-01'), 0)::DOUBLE AS current_mrr,
       cac::DOUBLE AS cac, (0.8 * ifnull(sum(mrr), 0) - ifnull(cac, 0))::DOUBLE AS net_value
FROM ids LEFT JOIN accounts USING (customer_id) LEFT JOIN account_months USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id, accounts.cac
"""

_VALID_PERIODS = """
periods AS MATERIALIZED (
    SELECT *, ifnull(end_date, 'infinity') AS last_day, row_number() OVER () AS row_id
    FROM subscriptions WHERE customer_id IS NOT NULL AND start_date <= last_day
)
"""

# Gaps and islands: a spell starts when none of the customer's subscriptions covers the prior day.
CUSTOMER_SPELLS = f"""WITH {_VALID_PERIODS},
starts AS (
    SELECT DISTINCT this.customer_id, this.start_date AS spell_start
    FROM periods AS this ANTI JOIN periods AS other
        ON other.customer_id = this.customer_id
        AND other.start_date < this.start_date AND other.last_day >= this.start_date - 1
)
SELECT periods.customer_id, row_number() OVER spells AS spell_no, spell_start,
       nullif(max(last_day), 'infinity') AS spell_end, count(*) AS row_count,
       spell_start - lag(spell_end) OVER spells - 1 AS gap_days
FROM periods ASOF JOIN starts
    ON starts.customer_id = periods.customer_id AND start_date >= spell_start
GROUP BY periods.customer_id, spell_start
WINDOW spells AS (PARTITION BY periods.customer_id ORDER BY spell_start)
"""

OVERLAPPING_SUBSCRIPTIONS = f"""WITH {_VALID_PERIODS}
SELECT this.subscription_id, this.customer_id, this.plan, this.start_date, this.end_date,
       count(*) AS overlap_count
FROM periods AS this JOIN periods AS other USING (customer_id, plan)
WHERE this.row_id <> other.row_id
  AND this.start_date <= other.last_day AND other.start_date <= this.last_day
GROUP BY this.row_id, 1, 2, 3, 4, 5
"""

RENEWAL_SCHEDULE = """
WITH expiring AS (
    SELECT *, 12 * ifnull(price_mrr, 0) AS arr,
           EXISTS (SELECT 1 FROM subscriptions AS later
                   WHERE later.customer_id = this.customer_id
                     AND later.start_date = this.end_date + 1) AS followed_up
    FROM subscriptions AS this WHERE DATE '2025-06-15' BETWEEN start_date AND end_date
)
SELECT date_trunc('month', end_date)::DATE AS end_month, plan, count(*) AS expiring_rows,
       count(DISTINCT customer_id) AS expiring_customers, sum(arr)::DOUBLE AS expiring_arr,
       sum(if(followed_up, 0, arr))::DOUBLE AS at_risk_arr
FROM expiring GROUP BY ALL
"""

RENEWAL_CHAINS = f"""WITH RECURSIVE {_VALID_PERIODS},
used AS (
    SELECT subscription_id, customer_id, start_date, end_date, price_mrr FROM periods
    WHERE subscription_id IS NOT NULL AND price_mrr IS NOT NULL GROUP BY 1, 2, 3, 4, 5
    QUALIFY count(*) OVER (PARTITION BY subscription_id) = 1
),
linked AS MATERIALIZED (
    SELECT this.*,
           first(other.subscription_id ORDER BY other.price_mrr DESC, other.subscription_id)
               AS predecessor
    FROM used AS this LEFT JOIN used AS other
        ON other.customer_id = this.customer_id AND other.end_date = this.start_date - 1
    GROUP BY ALL
),
chains AS (
    SELECT subscription_id, subscription_id AS origin_id, 0::BIGINT AS depth
    FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT linked.subscription_id, origin_id, depth + 1
    FROM linked JOIN chains ON chains.subscription_id = predecessor
)
SELECT chains.*, origin.start_date AS origin_start,
       (this.price_mrr - origin.price_mrr)::DOUBLE AS price_change
FROM chains JOIN used AS this USING (subscription_id)
JOIN used AS origin ON origin.subscription_id = origin_id
"""
