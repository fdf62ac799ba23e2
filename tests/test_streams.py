import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from runrate.plans import streams, streams_sql
from runrate.sources.keyed import UpsertTable
from runrate.sources.releases import PartedTable
from runrate.sources.tables import stream_table
from runrate.streaming.ledger import (
    CleanLedgerStream,
    CustomerBalanceStream,
    WinbackStream,
)
from tests.small_business import ASSUMPTIONS
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    append_stream_file,
    get_physical_plan,
    read_rows,
    write_tables,
    written_frames,
)

STREAMED_TABLES = {
    streams.stream_mrr_change: "mrr_events",
    streams.stream_ledger_upsert: "mrr_events",
    streams.stream_customer_balance: "mrr_events",
    streams.stream_segment_churn: "mrr_events",
    streams.stream_winbacks: "mrr_events",
    streams.stream_subscription_mrr: "subscription_changes",
}


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_a_stream_loses_nothing_to_a_stop_or_to_files_dated_long_ago(
    spark, messy_tables, tmp_path, monkeypatch, stream
):
    table = STREAMED_TABLES[stream]
    target = str(tmp_path / "job")
    fixed = {
        name: read_rows(messy_tables, name) for name in ("customers", "subscriptions")
    }
    folder = write_tables(tmp_path, **fixed)
    rows = read_rows(messy_tables, table)
    commit = PartedTable.commit

    def commit_then_stop(*args, **kwargs):
        commit(*args, **kwargs)
        raise Stopped

    append_stream_file(tmp_path, table, rows[0::3])
    stream(spark, folder, target=target)
    append_stream_file(tmp_path, table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(PartedTable, "commit", commit_then_stop)
        stream(spark, folder, target=target)
    append_stream_file(tmp_path, table, rows[2::3], days_old=365)

    result = stream(spark, folder, target=target)

    assert_matches_sql(
        result, messy_tables, getattr(streams_sql, stream.__name__.upper())
    )


def test_entries_without_an_id_are_quarantined(spark, tmp_path):
    folder = write_tables(tmp_path, mrr_events=[(1, 7), (None, 8), (None, 8)])
    job = CleanLedgerStream(spark, str(tmp_path / "job"))
    ledger = job.catch_up(stream_table(spark, folder, "mrr_events"))
    assert_rows_equal(ledger.select("event_id", "deliveries"), [(1, 1)])
    assert_rows_equal(job.quarantined().select("customer_id"), [(8,), (8,)])


def test_each_batch_emits_the_customers_it_changes(spark, tmp_path):
    emitted = {}

    def note(changed, batch_id):
        emitted[batch_id] = changed.select(
            "customer_id", "balance", "churned"
        ).collect()

    job = CustomerBalanceStream(
        spark, str(tmp_path / "job"), ASSUMPTIONS.as_of, on_change=note
    )
    for batch in (
        [(1, 1, "2024-01-01", "new", 10), (2, 2, "2024-01-01", "new", 20)],
        [(3, 2, "2024-02-01", "churn", -20)],
    ):
        job.catch_up(
            stream_table(
                spark, append_stream_file(tmp_path, "mrr_events", batch), "mrr_events"
            )
        )

    assert_rows_equal(emitted[0], [(1, 10, False), (2, 20, False)])
    assert_rows_equal(emitted[1], [(2, 0, True)])


def test_a_winback_takes_the_earliest_return_within_ninety_days_in_any_order(
    spark, tmp_path
):
    for batch in (
        [(1, 1, "2024-03-31", "reactivation"), (2, 2, "2024-04-01", "reactivation")],
        [(3, 1, "2024-01-01", "churn"), (4, 2, "2024-01-01", "churn")],
        [(5, 1, "2023-12-31", "churn")],
        [(6, 3, "2024-01-01", "churn"), (7, 3, "2024-02-01", "reactivation")],
        [(8, 3, "2024-01-01", "reactivation"), (9, 3, "2023-12-31", "reactivation")],
    ):
        folder = append_stream_file(tmp_path, "mrr_events", batch)
    job = WinbackStream(spark, str(tmp_path / "job"))
    assert_rows_equal(
        job.catch_up(stream_table(spark, folder, "mrr_events", bytes_per_batch=1)),
        [(1, "2024-01-01", "2024-03-31", 90), (3, "2024-01-01", "2024-01-01", 0)],
    )


def test_an_upsert_table_merges_its_parts_as_batches_pile_up(spark, tmp_path):
    def merge(rows):
        return rows.groupBy("id").agg(F.sum("seen").alias("seen"))

    table = UpsertTable(spark, str(tmp_path), merge)
    batch = spark.range(0, 2, numPartitions=1).withColumn("seen", lit(Decimal("0.25")))
    for batch_id in [*range(18), 17]:
        table.upsert(batch, batch_id)

    assert_rows_equal(table.read(), [(0, 4.5), (1, 4.5)])
    assert len(table.read().inputFiles()) == 3


def test_reading_the_ledger_regroups_only_the_entries_of_newer_parts(spark, tmp_path):
    append_stream_file(tmp_path, "mrr_events", [(number, 1) for number in range(100)])
    folder = append_stream_file(tmp_path, "mrr_events", [(7, 2), (100, 2)], days_old=-1)
    job = CleanLedgerStream(spark, str(tmp_path / "job"))
    ledger = job.catch_up(stream_table(spark, folder, "mrr_events", bytes_per_batch=1))
    assert_rows_equal(ledger.agg(count("*"), F.sum("deliveries")), [(101, 102)])

    regrouped = []
    table = UpsertTable(
        spark, f"{job.target}/table", lambda r: regrouped.append(r) or r, job.key
    )
    table.read()
    assert_rows_equal(regrouped[0].select("event_id"), [(7,), (7,), (100,)])


def test_a_batch_of_changes_looks_up_only_its_own_subscriptions(spark, tmp_path):
    exported = [(number, 1, "team", "2025-01-01", None, 10) for number in range(100)]
    folder = write_tables(tmp_path, subscriptions=exported)
    target = str(tmp_path / "job")
    append_stream_file(
        tmp_path, "subscription_changes", [(1, "2025-06-16", "delete", 5)]
    )
    streams.stream_subscription_mrr(spark, folder, target=target)
    append_stream_file(
        tmp_path, "subscription_changes", [(2, "2025-06-17", "delete", 6)]
    )

    with written_frames() as frames:
        totals = streams.stream_subscription_mrr(spark, folder, target=target)

    assert_rows_equal(totals, [("team", 98, 980)])
    assert not any("subscriptions.parquet" in str(rows.inputFiles()) for rows in frames)
    (lookup,) = [
        rows for rows in frames if "/job/subscriptions/" in str(rows.inputFiles())
    ]
    scans = re.findall("FileScan.*", get_physical_plan(lookup))
    assert scans and all("EqualTo(subscription_id,6)" in scan for scan in scans)


def test_entries_dated_ahead_count_once_they_are_due(spark, tmp_path):
    entries = [(1, 1, "2025-01-01", "new", 100), (2, 1, "2025-07-01", "churn", -100)]
    ledger = stream_table(
        spark, append_stream_file(tmp_path, "mrr_events", entries), "mrr_events"
    )

    def balances(month: int):
        job = CustomerBalanceStream(spark, str(tmp_path / "job"), date(2025, month, 15))
        return job.catch_up(ledger)

    assert_rows_equal(balances(6), [(1, 100, 1, "2025-01-01", False)])
    assert_rows_equal(balances(7), [(1, 0, 2, "2025-07-01", True)])
    with pytest.raises(ValueError, match="already count entries"):
        balances(5)
