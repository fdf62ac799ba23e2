"""Check RevenueModel reports against hand-calculated results for the small business dataset."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from runrate import Assumptions, RevenueModel, Sources
from runrate.operators import revenue
from runrate.sources.scratch import materialize
from tests.small_business import (
    APR,
    ASSUMPTIONS,
    CUSTOMERS,
    FEB,
    JAN,
    JUN,
    MAR,
    MAY,
    SUBSCRIPTIONS,
    TABLES,
)
from tests.support import assert_rows_equal, create_dataframe


def build_model(spark, assumptions=ASSUMPTIONS, **table_overrides) -> RevenueModel:
    tables = {
        name: create_dataframe(spark, name, rows) if isinstance(rows, list) else rows
        for name, rows in (TABLES | table_overrides).items()
    }
    return RevenueModel(Sources.of(**tables), assumptions)


def filter_by_month(df, month: str):
    return df.where(col(df.columns[0]) == month)


@pytest.fixture(scope="module")
def model(spark, small_tables) -> RevenueModel:
    return RevenueModel(Sources.at(spark, small_tables), ASSUMPTIONS, share=materialize)


def test_subscription_is_active_when_it_covers_month_end(model):
    active_ids_by_month = {
        JAN: [101, 102],
        FEB: [101, 103, 104],
        MAR: [101, 103, 105],
        MAY: [107, 108],
        JUN: [107, 108, 109],
    }
    assert_rows_equal(
        model.mrr_extension().select("month_start", "subscription_id"),
        [
            (month, sub_id)
            for month, sub_ids in active_ids_by_month.items()
            for sub_id in sub_ids
        ],
    )


def test_month_without_subscriptions_has_no_revenue_row(model):
    assert_rows_equal(
        model.mrr(), [(JAN, 500), (FEB, 400), (MAR, 450), (MAY, 520), (JUN, 580)]
    )
    assert_rows_equal(
        model.active_customers(), [(JAN, 2), (FEB, 2), (MAR, 3), (MAY, 2), (JUN, 3)]
    )


def test_mrr_change_filters_events_by_type_and_sign(model):
    assert_rows_equal(
        model.mrr_change(),
        [
            (JAN, 500, 0, 0, 0),
            (FEB, 80, 50, 150, 80),
            (MAR, 100, 0, 50, 0),
            (APR, 0, 0, 0, 450),
            (MAY, 400, 120, 0, 0),
            (JUN, 60, 0, 0, 0),
        ],
    )


def test_opening_balance_carries_over_empty_month_in_retention_but_not_arr_bridge(
    model,
):
    assert_rows_equal(
        model.nrr_grr().select("month_start", "beg_mrr", "grr", "nrr", "churn_rate"),
        [
            (JAN, 0, 0, 0, 0),
            (FEB, 500, 0.84, 0.64, 0.16),
            (MAR, 400, 1, 0.875, 0),
            (MAY, 450, 1, 19 / 15, 0),
            (JUN, 520, 1, 1, 0),
        ],
    )
    assert_rows_equal(
        model.arr_revenue_bridge().select("month_start", "beg_arr", "end_arr"),
        [
            (JAN, 0, 6000),
            (FEB, 6000, 4800),
            (MAR, 4800, 5400),
            (APR, 5400, None),
            (MAY, 0, 6240),
            (JUN, 6240, 6960),
        ],
    )


def test_unit_economics(model):
    assert_rows_equal(
        model.cac_ltv().drop("gross_margin", "churn_rate"),
        [
            (JAN, 2, 1800, 900, 250, 12000, 2.88),
            (FEB, 2, 1200, 600, 200, 1000, 2.4),
            (MAR, None, None, None, 150, 7200, None),
            (APR, None, None, None, None, None, None),
            (MAY, 1, 500, 500, 260, 12480, 20 / 13),
            (JUN, None, None, None, 580 / 3, 9280, None),
        ],
    )


def test_cohort_retention_is_null_without_first_month_revenue(model):
    assert_rows_equal(
        model.retention_cohorts(),
        [
            (JAN, 0, 500, 500, 1),
            (JAN, 1, 400, 500, 0.8),
            (JAN, 2, 350, 500, 0.7),
            (JAN, 4, 120, 500, 0.24),
            (JAN, 5, 120, 500, 0.24),
            (FEB, 1, 100, None, None),
            (MAY, 0, 400, 400, 1),
            (MAY, 1, 400, 400, 1),
        ],
    )


def test_segments_derive_from_revenue_and_null_segment_has_no_per_customer_metrics(
    model,
):
    assert_rows_equal(
        model.segment_kpi(),
        [
            (JAN, "ENT", 4800, 400, 1, 1200, 1200),
            (JAN, "SMB", 1200, 100, 1, 600, 600),
            (FEB, "ENT", 3000, 250, 0, 0, None),
            (FEB, "SMB", 1800, 150, 1, 300, 300),
            (MAR, "ENT", 3000, 250, 0, 0, None),
            (MAR, "SMB", 2400, 100, 0, 0, None),
            (APR, None, None, None, 0, 0, None),
            (MAY, "SMB", 1440, 120, 0, 0, None),
            (MAY, None, 4800, None, 0, 0, None),
            (JUN, "SMB", 1440, 120, 0, 0, None),
            (JUN, None, 5520, None, 0, 0, None),
        ],
    )


def test_arr_waterfall_accumulates_movements_from_opening_balance(model):
    assert_rows_equal(
        filter_by_month(model.arr_waterfall(), FEB).drop("month_start"),
        [
            (1, "opening", 6000, 6000),
            (2, "new", 960, 6960),
            (3, "expansion", 600, 7560),
            (4, "contraction", -1800, 5760),
            (5, "churn", -960, 4800),
            (6, "closing", 4800, 4800),
        ],
    )


def test_health_flags_are_null_when_metric_is_null(model):
    assert_rows_equal(
        model.kpi_health().select("month_start", "nrr_ok", "payback_ok"),
        [
            (JAN, False, True),
            (FEB, False, True),
            (MAR, False, None),
            (APR, None, None),
            (MAY, True, True),
            (JUN, False, None),
        ],
    )


def test_mrr_excludes_subscription_starting_after_midnight_on_month_end(spark):
    late_start_expr = "start_date::timestamp_ntz + make_dt_interval(0, if(subscription_id = 102, 10, 0))"
    subscriptions_df = create_dataframe(
        spark, "subscriptions", SUBSCRIPTIONS
    ).withColumn("start_date", expr(late_start_expr))
    mrr_df = build_model(spark, subscriptions=subscriptions_df).mrr()
    assert_rows_equal(
        mrr_df, [(JAN, 100), (FEB, 400), (MAR, 450), (MAY, 520), (JUN, 580)]
    )


def test_duplicate_customer_counts_twice_in_kpis_and_four_times_in_cohorts(spark):
    model = build_model(spark, customers=[*CUSTOMERS, CUSTOMERS[1]])
    assert_rows_equal(
        filter_by_month(model.kpi(), JAN).select("arr", "new_customers"),
        [(900 * 12, 2)],
    )
    assert (
        filter_by_month(model.retention_cohorts(), JAN).first().beg_cohort_mrr == 1700
    )
    assert (
        sum(
            row.new_customers
            for row in filter_by_month(model.segment_kpi(), JAN).collect()
        )
        == 3
    )


def test_gross_margin_and_fallback_lifetime_are_configurable(spark):
    assumptions = replace(ASSUMPTIONS, gross_margin=0.5, fallback_lifetime_months=10)
    january_df = filter_by_month(build_model(spark, assumptions).cac_ltv(), JAN)
    assert_rows_equal(
        january_df.select("gross_margin", "ltv", "payback_period"), [(0.5, 1250, 1.8)]
    )


def test_kpi_is_empty_when_as_of_precedes_all_data(spark):
    assert (
        build_model(spark, Assumptions(as_of=date(2023, 6, 15))).kpi().collect() == []
    )


def test_date_spine_ends_at_current_month_by_default(spark, small_tables):
    sources = Sources.at(spark, small_tables)
    spine_df = revenue.date_spine(sources.customers, sources.subscriptions)
    assert spine_df.agg(F.max("month_start")).first()[0] == date.today().replace(day=1)


def test_invalid_parameters_raise_value_error(model):
    with pytest.raises(ValueError, match="unknown dimensions"):
        model.revenue_by("country")
    with pytest.raises(ValueError, match="gross_margin"):
        Assumptions(gross_margin=80)
