"""Operator tests for large inputs and edge cases that the SQL comparison tests do not cover."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from runrate import Sources
from runrate.operators import accounts, chains, cohorts, ledger, markov, revenue
from runrate.plans import revenue as revenue_reports
from runrate.plans import revenue_sql
from runrate.plans.common_sql import MONTH_END_CTES
from tests.small_business import ASSUMPTIONS, JUN, MAY
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    run_sql,
    tuples,
    write_tables,
)


def test_customer_counts_are_exact_across_bitmap_words_and_before_epoch(
    spark, tmp_path
):
    start_dates = [date(1958, 1, 31) + timedelta(days=811 * i) for i in range(30)]
    rows = [
        (i, i % 7, "team", start, start + timedelta(days=97 * i), 10)
        for i, start in enumerate(start_dates)
    ]
    rows.append((30, 8, "team", date(1964, 9, 1), date(9999, 12, 31), 10))
    data_dir = write_tables(tmp_path, customers=[], subscriptions=rows)
    counts_df = revenue_reports.active_customers(spark, data_dir)
    assert_matches_sql(counts_df, data_dir, revenue_sql.ACTIVE_CUSTOMERS)


def test_max_decimal_amounts_sum_without_precision_loss(spark):
    rows = [(1, 1, "team", JUN, None, "9999999999999999.99")] * 20
    customers_df = create_dataframe(spark, "customers", [(1,)] * 5)
    mrr_df = revenue.monthly_mrr(
        customers_df, create_dataframe(spark, "subscriptions", rows), ASSUMPTIONS.as_of
    )
    assert str(mrr_df.first().mrr) == "999999999999999999.00"


def test_movements_and_derived_ledger_reconcile_to_closing_mrr(spark, messy_tables):
    subscriptions_df = Sources.at(spark, messy_tables).subscriptions.dropna(
        subset=["subscription_id", "customer_id"]
    )
    as_of = date(2025, 6, 30)
    closing_mrr_df = revenue.daily_mrr(subscriptions_df, as_of).agg(
        max_by("mrr", "calendar_date")
    )
    movements_df = accounts.customer_mrr_movements(subscriptions_df, as_of)
    assert_rows_equal(movements_df.selectExpr("sum(end_mrr - beg_mrr)"), closing_mrr_df)
    assert_rows_equal(
        ledger.derive_ledger(subscriptions_df, as_of).agg(F.sum("delta_mrr")),
        closing_mrr_df,
    )


def test_long_renewal_chain_resolves_to_root_subscription(spark):
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(3000)]
    rows = [(i, 1, "daily", day, day, i) for i, day in enumerate(days)]
    assert_rows_equal(
        chains.renewal_chains(create_dataframe(spark, "subscriptions", rows)),
        [(i, 0, i, days[0], i) for i in range(3000)],
    )


@given(
    st.lists(
        st.dictionaries(st.integers(-6, 9), st.integers(0, 3), min_size=1), max_size=4
    )
)
def test_trace_origins_matches_recursive_traversal(durations_by_end_day):
    account_intervals = [
        [(end - durations[end], end) for end in sorted(durations)]
        for durations in durations_by_end_day
    ]

    def find_root(intervals, position, depth=0):
        predecessors = [
            i
            for i, interval in enumerate(intervals)
            if interval[1] == intervals[position][0] - 1
        ]
        if predecessors:
            return find_root(intervals, predecessors[0], depth + 1)
        return {"position": position, "depth": depth}

    start_days, end_days = (
        pa.array(
            [
                [interval[bound] for interval in intervals]
                for intervals in account_intervals
            ],
            pa.list_(pa.int32()),
        )
        for bound in (0, 1)
    )
    expected = [
        [find_root(intervals, i) for i in range(len(intervals))]
        for intervals in account_intervals
    ]
    assert chains.trace_origins(start_days, end_days).to_pylist() == expected


def test_cohort_payback_uses_sub_cent_precision(spark):
    customers_df = create_dataframe(
        spark, "customers", [(1, MAY, None, "short", 8.01), (2, MAY, None, "even", 8)]
    )
    subscriptions_df = create_dataframe(
        spark,
        "subscriptions",
        [(1, 1, "team", MAY, None, 10.01), (2, 2, "team", MAY, None, 10)],
    )
    payback_df = cohorts.cohort_payback(customers_df, subscriptions_df, ASSUMPTIONS)
    assert_rows_equal(
        payback_df.select("acquisition_channel", "payback_age"),
        [("short", 1), ("even", 0)],
    )


def test_sparse_markov_chain_values_match_direct_solution(spark):
    rng = np.random.default_rng(1)
    weights = rng.random((12, 12)) * (rng.random((12, 12)) < 0.3) + 8 * np.eye(12)
    weights *= 0.99 / weights.sum(axis=1, keepdims=True)
    rewards, (src, dst) = rng.normal(50, 40, 12), np.nonzero(weights)
    states = pa.table({"state": range(12), "reward": rewards})
    transitions = pa.table(
        {"state": src, "next_state": dst, "weight": weights[src, dst]}
    )
    values_df = markov.solve_discounted_values(
        *map(spark.createDataFrame, (states, transitions))
    )
    expected = np.linalg.solve(np.eye(12) - weights, rewards)
    assert_rows_equal(values_df.select("state", "value"), enumerate(expected))


def test_approx_active_customers_is_within_five_percent(spark, larger_tables):
    exact_sql = f"""{MONTH_END_CTES}
        SELECT grain, date_trunc(grain, month_start)::DATE, count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM account_months)
        GROUP BY ALL
    """
    exact_counts = {
        row[:2]: row[2] for row in tuples(run_sql(larger_tables, exact_sql))
    }
    estimates = tuples(revenue_reports.approx_active_customers(spark, larger_tables))
    assert {row[:2] for row in estimates} == exact_counts.keys()
    for grain, period, estimate in estimates:
        assert abs(estimate - exact_counts[grain, period]) <= max(
            2, 0.05 * exact_counts[grain, period]
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, larger_tables
):
    values_sql = f"""{MONTH_END_CTES}
        SELECT month_start, list(mrr::DOUBLE) FROM account_months WHERE mrr > 0 GROUP BY ALL
    """
    values_by_month = dict(tuples(run_sql(larger_tables, values_sql)))
    estimates = tuples(revenue_reports.approx_mrr_quantiles(spark, larger_tables))
    assert {row[0] for row in estimates} == values_by_month.keys()
    for month, customer_count, *quantiles in estimates:
        values = values_by_month[month]
        assert customer_count == len(values)
        for probability, estimate in zip((0.25, 0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * customer_count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * customer_count
            )
