"""DuckDB SQL for the ledger reports."""

from runrate.plans.common_sql import MONTH_END_CTES

CLASSIFY_MOVEMENTS = f"""{MONTH_END_CTES}
SELECT event_id, customer_id, month_start, event_type, delta_mrr::DOUBLE AS delta_mrr,
       if(movement = 'new', size, 0)::DOUBLE AS new_mrr,
       if(movement = 'expansion', size, 0)::DOUBLE AS expansion_mrr,
       if(movement = 'contraction', size, 0)::DOUBLE AS contraction_mrr,
       if(movement = 'churn', size, 0)::DOUBLE AS churn_mrr
FROM entries
"""

BRIDGE_RECONCILIATION = f"""{MONTH_END_CTES},
months AS (
    SELECT month_start, ifnull(lag(mrr) OVER (ORDER BY month_start), 0) AS beg_mrr,
           ifnull(mrr, 0) AS end_mrr,
           ifnull(sum(delta_mrr) FILTER (movement IS NOT NULL), 0) AS ledger_net,
           ifnull(sum(delta_mrr) FILTER (movement IS NULL), 0) AS ignored_mrr,
           end_mrr - beg_mrr - ledger_net AS gap
    FROM calendar LEFT JOIN company USING (month_start) LEFT JOIN entries USING (month_start)
    GROUP BY month_start, mrr
)
SELECT month_start, COLUMNS(* EXCLUDE month_start)::DOUBLE FROM months
"""

DERIVE_LEDGER = """
WITH usable AS (
    SELECT * FROM subscriptions
    WHERE subscription_id IS NOT NULL AND customer_id IS NOT NULL AND price_mrr IS NOT NULL
      AND start_date <= ifnull(end_date, 'infinity')
),
edges AS (
    SELECT *, start_date AS event_date, 1 AS direction FROM usable
    UNION ALL
    SELECT *, end_date + 1, -1 FROM usable
),
numbered AS (
    SELECT *, row_number() OVER so_far AS entry_no, sum(direction) OVER so_far AS live
    FROM edges WHERE event_date <= '2025-06-30'
    WINDOW so_far AS (PARTITION BY customer_id
                      ORDER BY event_date, direction DESC, subscription_id, direction * price_mrr
                      ROWS UNBOUNDED PRECEDING)
)
SELECT customer_id, entry_no, subscription_id, event_date,
       CASE WHEN entry_no = 1 THEN 'new'
            WHEN direction = 1 THEN if(live = 1, 'reactivation', 'upgrade')
            ELSE if(live = 0, 'churn', 'downgrade') END AS event_type,
       (direction * price_mrr)::DOUBLE AS delta_mrr
FROM numbered
"""

LEDGER_MISMATCHES = """
WITH held AS (
    SELECT customer_id, sum(price_mrr) AS total FROM subscriptions
    WHERE DATE '2025-05-31' BETWEEN start_date AND ifnull(end_date, 'infinity') GROUP BY ALL
),
booked AS (
    SELECT customer_id, sum(delta_mrr) AS total FROM mrr_events
    WHERE event_date <= '2025-05-31' GROUP BY ALL
)
SELECT customer_id, ifnull(held.total, 0)::DOUBLE AS subscription_mrr,
       ifnull(booked.total, 0)::DOUBLE AS ledger_mrr,
       (ifnull(booked.total, 0) - ifnull(held.total, 0))::DOUBLE AS difference
FROM held FULL JOIN booked USING (customer_id)
WHERE customer_id IS NOT NULL AND difference <> 0
"""

LEDGER_RUNNING_BALANCE = """
SELECT customer_id, row_number() OVER so_far AS entry_no, event_id, event_date,
       delta_mrr::DOUBLE AS delta_mrr, sum(delta_mrr) OVER so_far::DOUBLE AS balance
FROM mrr_events
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND delta_mrr IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id ORDER BY event_date, event_id NULLS LAST, delta_mrr
                  ROWS UNBOUNDED PRECEDING)
"""

LATE_EVENT_RESTATEMENT = f"""{MONTH_END_CTES},
judged AS (
    SELECT *, ifnull(recorded_at >= last_day(month_start) + 6, false) AS is_late
    FROM entries WHERE month_start IS NOT NULL AND movement IS NOT NULL
)
SELECT month_start, movement, sum(if(is_late, 0, size))::DOUBLE AS closed_mrr,
       sum(if(is_late, size, 0))::DOUBLE AS late_mrr, sum(size)::DOUBLE AS final_mrr,
       count(*) FILTER (is_late) AS late_events
FROM judged GROUP BY ALL
"""

LEDGER_OUTLIERS = f"""{MONTH_END_CTES},
sized AS (
    SELECT *, quantile_disc(size, 0.5) OVER (PARTITION BY event_type, segment) AS typical
    FROM entries LEFT JOIN accounts USING (customer_id) WHERE size > 0
)
SELECT event_id, customer_id, event_type, segment, delta_mrr::DOUBLE AS delta_mrr,
       typical::DOUBLE AS typical_mrr
FROM sized WHERE size > 50 * typical
"""
