"""Check that each report with a reference SQL query matches its columns, types and rows."""

import pytest

from runrate.plans import (
    accounts,
    accounts_sql,
    economics,
    economics_sql,
    ledger,
    ledger_sql,
    retention,
    retention_sql,
    revenue,
    revenue_sql,
)
from tests.support import assert_matches_sql, write_tables

REPORTS = {
    getattr(module, name.lower()): sql
    for module, sql_module in [
        (revenue, revenue_sql),
        (retention, retention_sql),
        (economics, economics_sql),
        (ledger, ledger_sql),
        (accounts, accounts_sql),
    ]
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(module, name.lower())
}

# Reports that use a different plan when tables are too large to broadcast and keys are skewed.
SKEW_AWARE_REPORTS = [
    revenue.mrr_extension,
    revenue.mrr,
    revenue.revenue_cube,
    revenue.revenue_concentration,
    retention.retention_cohorts,
    retention.segment_retention,
    economics.cohort_payback,
    ledger.derive_ledger,
    ledger.ledger_running_balance,
    ledger.ledger_outliers,
    accounts.overlapping_subscriptions,
    accounts.renewal_chains,
]

HEADLINE_REPORTS = [
    revenue.arr_revenue_bridge,
    retention.retention_cohorts,
    economics.kpi,
    economics.segment_kpi,
]


def parametrize_reports(reports):
    return pytest.mark.parametrize(
        "report", reports, ids=lambda report: report.__name__
    )


@parametrize_reports(REPORTS)
def test_messy_tables(spark, messy_tables, report):
    assert_matches_sql(report(spark, messy_tables), messy_tables, REPORTS[report])


@parametrize_reports(SKEW_AWARE_REPORTS)
def test_large_skewed_tables(spark, messy_tables, as_if_huge, report):
    assert_matches_sql(report(spark, messy_tables), messy_tables, REPORTS[report])


@parametrize_reports(HEADLINE_REPORTS)
def test_sample_tables(spark, sample_tables, report):
    assert_matches_sql(report(spark, sample_tables), sample_tables, REPORTS[report])


@parametrize_reports(
    [
        *HEADLINE_REPORTS,
        revenue.daily_mrr,
        economics.plan_lifetime_value,
        accounts.renewal_chains,
    ]
)
def test_empty_tables_return_no_rows(spark, tmp_path, report):
    folder = write_tables(tmp_path, customers=[], subscriptions=[], mrr_events=[])
    assert report(spark, folder).collect() == []
