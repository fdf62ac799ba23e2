"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from runrate.plans.common_sql import (
    CHANGED_SUBSCRIPTIONS,
    MONTH_END_CTES,
    MOVEMENT_SUMS,
)

STREAM_MRR_CHANGE = f"""{MONTH_END_CTES},
months AS (
    SELECT month_start, {MOVEMENT_SUMS}, count(*) AS event_count
    FROM entries WHERE month_start IS NOT NULL GROUP BY month_start
)
SELECT month_start, COLUMNS('_mrr')::DOUBLE, event_count FROM months
"""

STREAM_LEDGER_UPSERT = """
SELECT event_id, customer_id, event_date, event_type, delta_mrr::DOUBLE AS delta_mrr, recorded_at,
       count(*) OVER entry AS deliveries
FROM mrr_events WHERE event_id IS NOT NULL
WINDOW entry AS (PARTITION BY event_id)
QUALIFY row_number() OVER (entry ORDER BY recorded_at DESC NULLS LAST, delta_mrr DESC NULLS LAST,
                           event_date DESC NULLS LAST, event_type DESC NULLS LAST,
                           customer_id DESC NULLS LAST) = 1
"""

STREAM_CUSTOMER_BALANCE = """
SELECT customer_id, ifnull(sum(delta_mrr), 0)::DOUBLE AS balance, count(*) AS event_count,
       max(event_date) AS last_event_date,
       ifnull(last(event_type = 'churn' ORDER BY event_date, event_type <> 'churn')
                  FILTER (event_type IN ('churn', 'new', 'reactivation')), false) AS churned
FROM mrr_events WHERE customer_id IS NOT NULL AND event_date <= '2025-06-15' GROUP BY customer_id
"""

STREAM_SEGMENT_CHURN = f"""{MONTH_END_CTES},
windowed AS (
    SELECT event_date + unnest(range(7))::INT AS window_end, segment, size
    FROM entries LEFT JOIN accounts USING (customer_id)
    WHERE movement = 'churn' AND event_date IS NOT NULL
)
SELECT window_end, segment, count(*) AS churn_events, sum(size)::DOUBLE AS churn_mrr,
       max(size)::DOUBLE AS largest_loss
FROM windowed GROUP BY ALL
"""

STREAM_WINBACKS = """
SELECT customer_id, gone.event_date AS churn_date, min(back.event_date) AS return_date,
       return_date - churn_date AS days_away
FROM mrr_events AS gone JOIN mrr_events AS back USING (customer_id)
WHERE gone.event_type = 'churn' AND back.event_type = 'reactivation'
  AND back.event_date - gone.event_date BETWEEN 0 AND 90
GROUP BY customer_id, gone.event_date
"""

STREAM_SUBSCRIPTION_MRR = f"""
SELECT plan, count(*) AS active_subscriptions, ifnull(sum(price_mrr), 0)::DOUBLE AS mrr
FROM ({CHANGED_SUBSCRIPTIONS})
WHERE DATE '2025-06-30' BETWEEN start_date AND ifnull(end_date, 'infinity') GROUP BY plan
"""
