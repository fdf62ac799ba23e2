"""DuckDB SQL for the tables and reports produced by the publishing jobs."""

from runrate.plans import economics_sql, retention_sql, revenue_sql, streams_sql
from runrate.plans.common_sql import CHANGED_SUBSCRIPTIONS, MONTH_END_CTES


def _result_summary_sql(name_column: str, **queries: str) -> str:
    """Build SQL for each query's row count and month range. The month must be the first column."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS {name_column}, count(*) AS row_count, min(month) AS first_month,
                   max(month) AS last_month
            FROM ({sql}) AS result(month)"""
        for name, sql in queries.items()
    )


PUBLISH_MARTS = _result_summary_sql(
    "table_name",
    assumptions="SELECT NULL::DATE",
    date_spine=revenue_sql.DATE_SPINE,
    mrr_extension=revenue_sql.MRR_EXTENSION,
    mrr=revenue_sql.MRR,
    arr=revenue_sql.ARR,
    mrr_change=revenue_sql.MRR_CHANGE,
    nrr_grr=retention_sql.NRR_GRR,
    cac_ltv=economics_sql.CAC_LTV,
    arr_change=revenue_sql.ARR_CHANGE,
    arr_revenue_bridge=revenue_sql.ARR_REVENUE_BRIDGE,
    kpi=economics_sql.KPI,
    retention_cohorts=retention_sql.RETENTION_COHORTS,
    active_customers=revenue_sql.ACTIVE_CUSTOMERS,
    segment_kpi=economics_sql.SEGMENT_KPI,
    channel_kpi=economics_sql.CHANNEL_KPI,
)

EXPORT_DASHBOARD = _result_summary_sql(
    "panel",
    arr_waterfall=revenue_sql.ARR_WATERFALL,
    retention_trend=retention_sql.RETENTION_TREND,
    revenue_trend=revenue_sql.REVENUE_TREND,
    kpi_health=economics_sql.KPI_HEALTH,
)

INSTALL_VIEWS = f"{MONTH_END_CTES} SELECT * REPLACE (mrr::DOUBLE AS mrr) FROM company"

BACKFILL_MONTHS = f"""{MONTH_END_CTES}
SELECT month_start, count(*) AS row_count, sum(price_mrr)::DOUBLE AS mrr,
       if(month_start <= '2022-12-01', 1, 2)::BIGINT AS run_no
FROM counted GROUP BY month_start
"""

REFRESH_MRR_EXTENSION = f"""
WITH changed AS MATERIALIZED ({CHANGED_SUBSCRIPTIONS}),
was AS ({BACKFILL_MONTHS}),
now AS (WITH subscriptions AS (FROM changed) FROM ({BACKFILL_MONTHS}))
SELECT month_start, ifnull(was.row_count, 0) AS rows_before, ifnull(now.row_count, 0) AS rows_after,
       ifnull(was.mrr, 0) AS mrr_before, ifnull(now.mrr, 0) AS mrr_after
FROM was FULL JOIN now USING (month_start)
"""

MERGE_SUBSCRIPTION_CHANGES = f"""
SELECT * REPLACE (price_mrr::DOUBLE AS price_mrr) FROM ({CHANGED_SUBSCRIPTIONS})
"""

SUBSCRIPTION_HISTORY = """
WITH states AS (
    SELECT DISTINCT *,
           if(op = 'delete', 'gone',
              to_json((customer_id, plan, start_date, end_date, price_mrr))::TEXT) AS state
    FROM subscription_changes
),
turns AS (
    SELECT * FROM states
    QUALIFY state <> lag(state, 1, 'gone') OVER (PARTITION BY subscription_id ORDER BY change_id)
)
SELECT subscription_id, count(*) FILTER (state <> 'gone') OVER log AS version_no,
       customer_id, plan, start_date, end_date, price_mrr::DOUBLE AS price_mrr,
       changed_at AS valid_from, lead(changed_at) OVER log AS valid_to
FROM turns
WINDOW log AS (PARTITION BY subscription_id ORDER BY change_id)
QUALIFY state <> 'gone'
"""


def _stored_metrics_sql(as_of: str) -> str:
    """Build SQL for the expected counts and amounts in each store after a full build at ``as_of``."""
    balances_sql = streams_sql.STREAM_CUSTOMER_BALANCE.replace("2025-06-15", as_of)
    return f"""
        WITH changed AS ({CHANGED_SUBSCRIPTIONS}),
        month_ends AS (
            SELECT last_day(unnest(generate_series(date_trunc('month', min(start_date)),
                                                   DATE '{as_of}', INTERVAL 1 MONTH))) AS day
            FROM changed
        ),
        items AS (
            SELECT 'history' AS store, strftime(day, '%Y-%m') AS item, price_mrr AS amount
            FROM month_ends JOIN changed ON day BETWEEN start_date AND ifnull(end_date, 'infinity')
            LEFT JOIN customers USING (customer_id)
            UNION ALL
            SELECT 'plans', plan, price_mrr FROM changed
            WHERE last_day(DATE '{as_of}') BETWEEN start_date AND ifnull(end_date, 'infinity')
            UNION ALL
            SELECT 'balances', if(churned, 'churned', 'not_churned'), balance::DECIMAL(18, 2)
            FROM ({balances_sql})
        )
        SELECT DATE '{as_of}' AS as_of, store, item, count(*) AS item_count,
               ifnull(sum(amount), 0)::DOUBLE AS amount
        FROM items GROUP BY ALL
    """


MONTH_ROLLOVER = f"({_stored_metrics_sql('2025-06-15')}) UNION ALL ({_stored_metrics_sql('2025-07-15')})"
