"""DuckDB SQL for the ingestion job reports. These queries cannot parse the spreadsheet files."""

from runrate.plans.accounts_sql import DEDUPE_CUSTOMERS
from runrate.plans.economics_sql import KPI
from runrate.plans.streams_sql import STREAM_LEDGER_UPSERT

LOAD_DATABASE = """
SELECT 'customers' AS table_name, count(*) AS row_count,
       (SELECT list_sum([*COLUMNS(*)])::BIGINT
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM customers)) AS null_count,
       sum(cac)::DOUBLE AS amount_total, min(signup_date) AS first_date,
       max(signup_date) AS last_date
FROM customers
UNION ALL
SELECT 'subscriptions', count(*),
       (SELECT list_sum([*COLUMNS(*)])::BIGINT
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM subscriptions)),
       sum(price_mrr), min(start_date), max(start_date)
FROM subscriptions
UNION ALL
SELECT 'mrr_events', count(*),
       (SELECT list_sum([*COLUMNS(*)])::BIGINT
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM mrr_events)),
       sum(delta_mrr), min(event_date), max(event_date)
FROM mrr_events
"""

VALIDATE_SOURCES = """
WITH all_rows AS (
    SELECT 'customers' AS table_name, customer_id AS id, signup_date AS day, cac AS amount
    FROM customers
    UNION ALL BY NAME
    SELECT 'subscriptions' AS table_name, subscription_id AS id, start_date AS day,
           price_mrr AS amount, customer_id, end_date
    FROM subscriptions
    UNION ALL BY NAME
    SELECT 'mrr_events' AS table_name, event_id AS id, event_date AS day, delta_mrr AS amount,
           customer_id,
           CASE WHEN event_type IN ('new', 'upgrade', 'reactivation') THEN 1
                WHEN event_type IN ('downgrade', 'churn') THEN -1 END AS direction
    FROM mrr_events
),
judged AS (
    SELECT table_name, MAP {
        'null_id': id IS NULL,
        'repeated_id': count(id) OVER (PARTITION BY table_name, id) > 1,
        'null_date': day IS NULL,
        'null_amount': amount IS NULL,
        'unknown_customer': NOT EXISTS (SELECT 1 FROM customers
                                        WHERE customers.customer_id = all_rows.customer_id),
        'ends_before_start': end_date < day,
        'unknown_type': direction IS NULL,
        'wrong_sign': direction * amount < 0
    } AS breaks
    FROM all_rows
),
rules AS (
    SELECT table_name, unnest(['null_id', 'repeated_id', 'null_date', 'null_amount'] || own) AS rule
    FROM (VALUES ('customers', []),
                 ('subscriptions', ['unknown_customer', 'ends_before_start']),
                 ('mrr_events', ['unknown_customer', 'unknown_type', 'wrong_sign']))
        AS tables(table_name, own)
)
SELECT table_name, rule, count(*) FILTER (breaks[rule]) AS bad_rows, count(breaks) AS total_rows
FROM rules LEFT JOIN judged USING (table_name) GROUP BY ALL
"""

# strip_accents approximates Unicode decomposition; results differ for characters like ligatures.
LABEL_VARIANTS = """
WITH labels AS (
    SELECT 'customers' AS table_name, 'segment' AS column_name, segment AS label FROM customers
    UNION ALL SELECT 'customers', 'acquisition_channel', acquisition_channel FROM customers
    UNION ALL SELECT 'subscriptions', 'plan', plan FROM subscriptions
    UNION ALL SELECT 'mrr_events', 'event_type', event_type FROM mrr_events
),
valid AS (
    SELECT 'mrr_events' AS table_name, 'event_type' AS column_name, true AS is_valid,
           unnest(['new', 'upgrade', 'reactivation', 'downgrade', 'churn']) AS label
),
spellings AS (
    SELECT *, regexp_replace(lower(strip_accents(label)), '[^\\pL\\pN]', '', 'g') AS letters,
           [letters[:place] || letters[place + 2:] FOR place IN range(length(letters) + 1)
            IF length(letters) BETWEEN 5 AND 64 AND letters[place + 1] !~ '[0-9]'] AS shortened
    FROM (SELECT *, count(*) AS row_count FROM labels GROUP BY ALL)
    FULL JOIN valid USING (table_name, column_name, label)
)
SELECT table_name, column_name, own.label, other.label AS usual_label, own.row_count,
       if(own.letters = other.letters, 'format', 'typo') AS problem
FROM spellings AS own JOIN spellings AS other USING (table_name, column_name)
WHERE own.letters <> ''
  AND (own.letters = other.letters OR list_has_any(own.shortened, other.shortened))
QUALIFY own.label <> other.label AND row_number() OVER (
    PARTITION BY column_name, own.label
    ORDER BY other.is_valid NULLS LAST, other.row_count DESC, other.label
) = 1
"""

# Map each duplicate file to its original upload. The rows they load cannot be checked in SQL.
DUPLICATE_FILES = """
SELECT workbook_id, file_name, uploaded_at,
       first(workbook_id) OVER (PARTITION BY file_bytes ORDER BY uploaded_at, workbook_id)
           AS original_id
FROM workbooks QUALIFY workbook_id <> original_id
"""

_HEADLINE_METRICS = f"""
FROM (SELECT month_start, COLUMNS(* EXCLUDE month_start)::DOUBLE FROM ({KPI}))
UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE month_start)))
"""

CLEAN_AND_RESTATE = f"""
WITH clean_customers AS MATERIALIZED (
    SELECT * REPLACE (cac::DECIMAL(18, 2) AS cac) FROM ({DEDUPE_CUSTOMERS})
),
clean_subscriptions AS MATERIALIZED (
    FROM subscriptions WHERE subscription_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscription_id
                               ORDER BY price_mrr, start_date, end_date, customer_id, plan) = 1
),
clean_events AS MATERIALIZED (
    SELECT * REPLACE (lower(trim(event_type, ' ')) AS event_type,
                      delta_mrr::DECIMAL(18, 2) AS delta_mrr)
    FROM ({STREAM_LEDGER_UPSERT})
),
clean AS (
    WITH customers AS (FROM clean_customers), subscriptions AS (FROM clean_subscriptions),
         mrr_events AS (FROM clean_events)
    FROM ({_HEADLINE_METRICS})
)
SELECT month_start, metric, raw.figure AS raw_value, clean.figure AS clean_value
FROM ({_HEADLINE_METRICS}) AS raw FULL JOIN clean USING (month_start, metric)
"""
