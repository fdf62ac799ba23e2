"""Check reports against hand-calculated results, mostly using the small business dataset."""

from dataclasses import replace
from datetime import date

from runrate.plans import accounts, economics, ledger, retention, revenue
from tests.small_business import APR, ASSUMPTIONS, FEB, JAN, JUN, MAR, MAY
from tests.support import assert_rows_equal, write_tables

# Month-end MRR by customer in the small business dataset:
#   January   1: 100, 2: 400           April  none
#   February  1: 150, 2: 250           May    1: 120, 5: 400
#   March     1: 100, 2: 250, 3: 100   June   1: 120, 5: 400, 99: 60


def test_logo_churn(spark, small_tables):
    assert_rows_equal(
        retention.logo_churn(spark, small_tables, ASSUMPTIONS),
        [
            (JAN, 0, 2, 0, 0, 2, None),
            (FEB, 2, 0, 0, 0, 2, 0),
            (MAR, 2, 1, 0, 0, 3, 0),
            (APR, 3, 0, 0, 3, 0, 1),
            (MAY, 0, 1, 1, 0, 2, None),
            (JUN, 2, 1, 0, 0, 3, 0),
        ],
    )


def test_survival_curve(spark, small_tables):
    # In the null segment, only customer 5 is observed to survive past its first month.
    assert_rows_equal(
        retention.survival_curve(spark, small_tables, ASSUMPTIONS),
        [
            ("SMB", 1, 2, 1, 0.5),
            ("SMB", 2, 1, 0, 0.5),
            ("SMB", 3, 1, 1, 0),
            ("ENT", 1, 1, 0, 1),
            ("ENT", 2, 1, 0, 1),
            ("ENT", 3, 1, 1, 0),
            (None, 1, 1, 0, 1),
        ],
    )


def test_plan_migration(spark, small_tables):
    assert_rows_equal(
        retention.plan_migration(spark, small_tables, ASSUMPTIONS),
        [
            (JAN, None, "basic", 1, 0, 100),
            (JAN, None, "pro", 1, 0, 400),
            (FEB, "pro", "basic", 1, 400, 250),
            (MAR, None, "basic", 1, 0, 100),
            (APR, "basic", None, 3, 450, 0),
            (MAY, None, "basic", 1, 0, 120),
            (MAY, None, "pro", 1, 0, 400),
            (JUN, None, "basic", 1, 0, 60),
        ],
    )


def test_trailing_retention(spark, small_tables):
    # A year later, customer 1 is the only early customer still active, with an MRR of 120.
    next_year_assumptions = replace(ASSUMPTIONS, as_of=date(2025, 5, 15))
    assert_rows_equal(
        retention.trailing_retention(spark, small_tables, next_year_assumptions),
        [
            ("2025-01-01", 2, 500, 120 / 500, 100 / 500, 1 / 2),
            ("2025-02-01", 2, 400, 120 / 400, 120 / 400, 1 / 2),
            ("2025-03-01", 3, 450, 120 / 450, 100 / 450, 1 / 3),
            ("2025-05-01", 2, 520, 1, 1, 1),
        ],
    )


def test_revenue_concentration(spark, small_tables):
    assert_rows_equal(
        revenue.revenue_concentration(spark, small_tables, ASSUMPTIONS),
        [
            (JAN, 2, 500, 0.8, 0.8, 0.68, 0.3),
            (FEB, 2, 400, 0.625, 0.625, 0.53125, 0.125),
            (MAR, 3, 450, 5 / 9, 5 / 9, 33 / 81, 300 / 1350),
            (MAY, 2, 520, 10 / 13, 10 / 13, 109 / 169, 280 / 1040),
            (JUN, 3, 580, 20 / 29, 20 / 29, 445 / 841, 680 / 1740),
        ],
    )


def test_recognized_revenue(spark, small_tables):
    assert_rows_equal(
        revenue.recognized_revenue(spark, small_tables, ASSUMPTIONS),
        [
            (JAN, 22, (22 * 100 + 400) / 31),
            (FEB, 29, (29 * 100 + 28 * 400 + 250 + 15 * 50 + 9 * 80) / 29),
            (MAR, 31, 100 + 250 + 100 + 15 * 50 / 31),
            (APR, 20, (10 * 250 + 20 * 100) / 30),
            (MAY, 29, (29 * 400 + 12 * 120) / 31),
            (JUN, 15, 15 * 520 / 30),
        ],
    )


def test_growth_efficiency(spark, small_tables):
    # Monthly MRR gains are 500, 130, 100, 0, 520 and 60; losses are 0, 230, 50, 450, 0 and 0.
    assert_rows_equal(
        economics.growth_efficiency(spark, small_tables, ASSUMPTIONS),
        [
            (JAN, None, 6000, 1800, 6000 / 1800),
            (FEB, 630 / 230, 4800, 3000, 1.6),
            (MAR, 730 / 280, 5400, 3000, 1.8),
            (APR, 230 / 730, -6000, 1200, -5),
            (MAY, 620 / 500, 1440, 500, 2.88),
            (JUN, 580 / 450, 1560, 500, 3.12),
        ],
    )


def test_cohort_irr(spark, tmp_path):
    # 80 / 2 + 80 / 4 = 60, and 0 / 0.5 + 40 / 0.25 = 160. Other cohorts have no cost or no revenue.
    acquisitions = {
        1: ("doubles", 60),
        2: ("halves", 160),
        3: ("free", 0),
        4: ("idle", 10),
    }
    data_dir = write_tables(
        tmp_path,
        customers=[
            (customer_id, MAY, None, *fields)
            for customer_id, fields in acquisitions.items()
        ],
        subscriptions=[
            (1, 1, "team", MAY, None, 100),
            (2, 2, "team", JUN, None, 50),
            (3, 3, "team", MAY, None, 100),
        ],
    )
    assert_rows_equal(
        economics.cohort_irr(spark, data_dir, ASSUMPTIONS),
        [(MAY, "doubles", 60, 2), (MAY, "halves", 160, 0.5)],
    )


def test_ledger_outliers(spark, tmp_path):
    # The lower median of the six nonzero absolute amounts is 2, so outliers must exceed 100.
    amounts = [0, 0, None, 1, 2, 2, 3, 100, -100.01]
    events = [
        (event_id, 1, JAN, "upgrade", amount) for event_id, amount in enumerate(amounts)
    ]
    events += [(10, 1, JAN, "Upgrade", 5000), (11, None, JAN, "upgrade", 5000)]
    customers = [(1, JAN, "SMB"), (1, JAN, "ENT")]
    data_dir = write_tables(tmp_path, customers=customers, mrr_events=events)
    assert_rows_equal(
        ledger.ledger_outliers(spark, data_dir), [(8, 1, "upgrade", "ENT", -100.01, 2)]
    )


def test_overlapping_subscriptions(spark, tmp_path):
    rows = [
        (
            1,
            1,
            "team",
            "2024-01-01",
            "2024-01-31",
        ),  # Overlaps subscription 2 on its end date
        (2, 1, "team", "2024-01-31", "2024-02-29"),
        (
            3,
            1,
            "team",
            "2024-03-01",
            None,
        ),  # Open-ended; follows subscription 2 without overlap
        (4, 1, "team", "2030-01-01", "2030-01-01"),
        (4, 1, "team", "2030-01-01", "2030-01-01"),
        (5, 1, "Team", "2024-01-01", None),
        (6, 2, "team", "2024-01-01", None),
        (7, 1, "team", "2024-01-20", "2024-01-10"),
    ]
    overlaps_df = accounts.overlapping_subscriptions(
        spark, write_tables(tmp_path, subscriptions=rows)
    )
    assert_rows_equal(
        overlaps_df, [(*row, count) for row, count in zip(rows, [1, 1, 2, 2, 2])]
    )


def test_plan_lifetime_value(spark, tmp_path):
    # Two months per plan gives a transition probability of 0.5 for basic -> pro and pro -> churn.
    rows = [
        (1, 1, "basic", JAN, "2024-02-29", 100),
        (2, 1, "pro", MAR, "2024-04-30", 200),
    ]
    pro_ltv = 160 / (1 - 0.99 / 2)
    basic_ltv = (80 + 0.99 / 2 * pro_ltv) / (1 - 0.99 / 2)
    data_dir = write_tables(tmp_path, subscriptions=rows)
    assert_rows_equal(
        economics.plan_lifetime_value(spark, data_dir, ASSUMPTIONS),
        [("basic", 2, 100, basic_ltv), ("pro", 2, 200, pro_ltv)],
    )


def test_date_spine_starts_at_first_subscription_even_if_inactive_at_month_end(
    spark, tmp_path
):
    rows = [
        (1, 1, "team", "2024-04-02", "2024-04-05", 10),
        (2, 1, "team", JUN, None, 10),
    ]
    data_dir = write_tables(
        tmp_path, customers=[(1, JUN, "SMB")], subscriptions=rows, mrr_events=[]
    )
    kpi_df = economics.kpi(spark, data_dir, ASSUMPTIONS)
    assert_rows_equal(
        kpi_df.select("month_start", "arr"), [(APR, None), (MAY, None), (JUN, 120)]
    )
    segments_df = economics.segment_kpi(spark, data_dir, ASSUMPTIONS)
    assert_rows_equal(
        segments_df.select("month_start", "segment"),
        [(APR, None), (MAY, None), (JUN, "SMB")],
    )


def test_price_volume_mix(spark, tmp_path):
    # Team rises from 100 to 110. Basic (20) is matched to one of two new rows averaging 50.
    old_plans = [("team", 100), ("basic", 20)]
    new_plans = [("team", 110), ("pro", 70), ("addon", 30)]
    rows = [(1, 1, plan, JAN, "2024-02-10", price) for plan, price in old_plans]
    rows += [(2, 1, plan, "2024-02-11", None, price) for plan, price in new_plans]
    effects_df = revenue.price_volume_mix(
        spark, write_tables(tmp_path, subscriptions=rows), ASSUMPTIONS
    )
    assert_rows_equal(effects_df, [(FEB, 1, 90, 10, 30, 50)])


def test_mrr_as_reported(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[(1,), (1,)],
        subscriptions=[(1, 1, "team", MAY, None, 10)],
        subscription_changes=[
            (5, "2024-06-20", "update", 1, 1, "team", JUN, None, 15),
            (4, "2024-06-22", "delete", 1),
        ],
    )
    assert_rows_equal(
        revenue.mrr_as_reported(spark, data_dir, ASSUMPTIONS),
        [
            ("2024-06-20", MAY, 0, -20),
            ("2024-06-20", JUN, 30, 10),
            ("2024-06-21", JUN, 30, 0),
            ("2024-06-22", JUN, 30, 0),
        ],
    )


def test_blended_cac(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[
            (1, JAN, None, "paid", 40),
            (1, JAN, None, "paid"),
            (2, JAN, None, "organic"),
        ],
        ad_campaigns=[(1, "paid")],
        ad_spend=[(1, JAN, 999, JAN), (1, JAN, 100, FEB), (7, JAN, 20, JAN)],
    )
    assert_rows_equal(
        economics.blended_cac(spark, data_dir, ASSUMPTIONS),
        [
            (JAN, "organic", 0, 1, 0, 0, None, 40),
            (JAN, "paid", 100, 2, 40, 50, 20, 40),
            (JAN, None, 20, 0, 0, None, None, 40),
        ],
    )
