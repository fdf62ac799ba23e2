"""Tests for physical plan properties that keep the reports fast at scale."""

import re

import pytest

from runrate.plans import accounts, economics, ledger, retention, revenue
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "report",
    [
        economics.kpi,
        economics.segment_kpi,
        revenue.arr_revenue_bridge,
        revenue.daily_mrr,
        revenue.revenue_cube,
        retention.retention_cohorts,
        retention.trailing_retention,
        accounts.overlapping_subscriptions,
    ],
    ids=lambda report: report.__name__,
)
def test_metrics_avoid_python_udfs_and_non_equi_joins(spark, small_tables, report):
    plan = get_physical_plan(report(spark, small_tables))
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan)


def test_mrr_does_not_shuffle_subscriptions(spark, small_tables):
    plan = get_physical_plan(revenue.mrr(spark, small_tables))
    probe_side_plan = plan[
        plan.index("BroadcastHashJoin") : plan.index("BroadcastExchange")
    ]
    assert "start_date" in probe_side_plan
    assert "Exchange" not in probe_side_plan


def test_subscription_months_are_not_shuffled(spark, small_tables):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        revenue.mrr_extension(spark, small_tables)
    )


def test_large_customers_table_is_not_broadcast(spark, small_tables, as_if_huge):
    assert "Broadcast" not in get_physical_plan(
        economics.segment_kpi(spark, small_tables)
    )


def test_segment_kpi_reuses_customer_exchange(spark, small_tables, any_size):
    df = economics.segment_kpi(spark, small_tables)
    df.collect()
    assert re.search(
        r"ReusedExchange \[customer_id#\w+, segment#", get_physical_plan(df)
    )


def test_ledger_scan_prunes_note_column_and_pushes_down_date_filter(
    spark, small_tables
):
    plan = get_physical_plan(ledger.ledger_mismatches(spark, small_tables))
    assert "note" not in plan
    assert "LessThanOrEqual(event_date" in plan


def test_top_customers_applies_window_group_limit_before_shuffle(spark, small_tables):
    plan = get_physical_plan(revenue.top_customers(spark, small_tables))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


@pytest.mark.parametrize(
    "report, scans",
    [
        (economics.kpi, 2),
        (economics.cac_ltv, 2),
        (economics.segment_kpi, 2),
        (economics.channel_kpi, 2),
        (revenue.arr_revenue_bridge, 1),
    ],
)
def test_date_spine_adds_no_extra_scan(spark, small_tables, report, scans):
    assert (
        len(
            re.findall(
                "FileScan.*start_date", get_physical_plan(report(spark, small_tables))
            )
        )
        == scans
    )
