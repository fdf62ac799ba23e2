import random
import re
from datetime import date, timedelta

import pytest

from runrate import Assumptions, RevenueModel, Sources
from runrate.operators.shifts import ANY, JOINING, explain_retention_shifts
from runrate.plans import retention
from runrate.sources.sizing import ROWS_PER_TASK_SETTING
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    settings,
    written_frames,
)

MONTHS = [
    date(year, month, 10) for year in (2022, 2023, 2024) for month in range(1, 13)
]
EXODUS = date(2024, 3, 10)
CAMPAIGN = date(2024, 9, 10)


def build_tables_with_two_shifts() -> dict[str, list[tuple]]:
    """Generate steady signups and churn, with spikes in paid SMB churn and partner signups."""
    rng = random.Random(3)
    customers, subscriptions, events = [], [], []
    signups = [(day, rng.choice(["paid", "organic", "partner"])) for day in MONTHS * 40]
    for record_id, (signup_date, channel) in enumerate(
        signups + [(CAMPAIGN, "partner")] * 400
    ):
        segment = rng.choice(["SMB", "Mid", "Large"])
        plan = rng.choice(["team", "pro"])
        churn_rates = {day: 0.02 for day in MONTHS if day > signup_date}
        if (segment, channel) == ("SMB", "paid") and EXODUS in churn_rates:
            churn_rates[EXODUS] = 0.7
        churn_date = next(
            (day for day, rate in churn_rates.items() if rng.random() < rate), None
        )
        customers.append((record_id, signup_date, segment, channel))
        subscriptions.append(
            (
                record_id,
                record_id,
                plan,
                signup_date,
                churn_date and churn_date - timedelta(1),
                100,
            )
        )
        events.append((record_id, record_id, churn_date, "churn", -100))
    return {
        "customers": customers,
        "subscriptions": subscriptions,
        "mrr_events": events,
    }


def with_gaps(business: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with null plans for paid SMB and null customer IDs on some other rows."""
    subscriptions, events = [], []
    for (record_id, _, *dimensions), subscription, event in zip(*business.values()):
        is_paid_smb = dimensions == ["SMB", "paid"]
        customer_id = record_id if is_paid_smb or record_id % 50 else None
        subscriptions.append(
            (
                record_id,
                customer_id,
                None if is_paid_smb else subscription[2],
                *subscription[3:],
            )
        )
        events.append((record_id, customer_id, *event[2:]))
    return {**business, "subscriptions": subscriptions, "mrr_events": events}


@pytest.mark.parametrize("altered", [dict, with_gaps])
def test_injected_shifts_are_detected_and_attributed_to_correct_customers(
    spark, altered
):
    as_of = date(2024, 12, 15)
    rows_by_table = altered(build_tables_with_two_shifts())
    tables = {
        name: create_dataframe(spark, name, rows)
        for name, rows in rows_by_table.items()
    }
    top_shifts_df = explain_retention_shifts(
        *tables.values(), as_of, months=1, places=1
    )
    model = RevenueModel(Sources.of(**tables), Assumptions(as_of))
    nrr = model.nrr_grr().where("month_start = '2024-03-01'").first().nrr
    growth = (
        model.revenue_trend().where("month_start = '2024-09-01'").first().growth_rate
    )
    assert_rows_equal(
        top_shifts_df.select("metric", "rate"),
        [("retention", nrr - 1), ("growth", growth)],
    )
    assert_rows_equal(
        top_shifts_df.select(
            "metric", "month_start", "segment", "acquisition_channel", "plan", "cohort"
        ),
        [
            ("retention", "2024-03-01", "SMB", "paid", ANY, ANY),
            ("growth", "2024-09-01", ANY, "partner", ANY, JOINING),
        ],
    )


def test_messy_tables_produce_ranked_explanations_without_nulls(spark, messy_tables):
    shifts_pdf = retention.explain_retention_shifts(spark, messy_tables).toPandas()
    assert not shifts_pdf.isna().any().any()
    assert shifts_pdf.revenue_share.between(0, 1).all()
    ranks = shifts_pdf.groupby(["metric", "month_start"]).place.apply(sorted)
    assert ranks.tolist() == [[1, 2, 3, 4, 5]] * 6


def test_baseline_uses_available_months_when_history_is_short(spark):
    tables = [
        create_dataframe(spark, name, rows)
        for name, rows in build_tables_with_two_shifts().items()
    ]
    rows = explain_retention_shifts(
        *tables, date(2022, 9, 15), months=12, places=1
    ).collect()
    assert len(rows) > 6
    assert all(row.baseline_months == row.month_start.month - 2 for row in rows)


def test_customer_partition_count_scales_with_row_count(spark):
    tables = [
        create_dataframe(spark, name, rows)
        for name, rows in build_tables_with_two_shifts().items()
    ]
    conf = {ROWS_PER_TASK_SETTING: "368", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, conf), written_frames() as written_dfs:
        explain_retention_shifts(*tables, date(2024, 12, 15))
    partition_counts = re.findall(
        r"\(customer_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(written_dfs[0]),
    )
    # 1,840 subscriptions each have a start and an end row; 1,840 ledger entries and the
    # customer profiles are then added to those rows.
    assert sorted(map(int, partition_counts)) == [10, 15, 15]
