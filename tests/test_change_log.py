from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from runrate import Sources
from runrate.jobs import subscription_store
from runrate.jobs.month_history import MonthHistory
from runrate.jobs.subscription_store import MergeCounts, SubscriptionStore
from runrate.operators.revenue import mrr_extension
from runrate.plans import publishing, publishing_sql, revenue_sql
from runrate.plans.common import format_report
from runrate.plans.common_sql import CHANGED_SUBSCRIPTIONS
from runrate.sources import files, keyed
from tests.small_business import (
    ASSUMPTIONS,
    CUSTOMERS,
    FEB,
    JAN,
    JUN,
    MAR,
    MAY,
    SUBSCRIPTIONS,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    finished_stages,
    create_dataframe,
    stopped_at,
)

AS_OF = ASSUMPTIONS.as_of


def create_change_log(spark, *changes: tuple):
    """Create a change log DataFrame from (change_id, op, subscription row) tuples."""
    rows = [(change_id, "2024-06-20", op, *row) for change_id, op, row in changes]
    return create_dataframe(spark, "subscription_changes", rows)


def interrupt_before_completion_marker(release: str = ""):
    """Simulate a crash after writing a release's files but before its completion marker."""
    return stopped_at(
        files, "create_text", lambda _, path, text: f"{release}/_COMPLETE" in path
    )


@pytest.fixture
def customers(spark):
    return create_dataframe(spark, "customers", CUSTOMERS)


@pytest.fixture
def subscriptions(spark):
    return create_dataframe(spark, "subscriptions", SUBSCRIPTIONS)


@pytest.fixture
def store(spark, tmp_path) -> SubscriptionStore:
    return SubscriptionStore(spark, str(tmp_path))


@pytest.fixture
def history(spark, tmp_path) -> MonthHistory:
    return MonthHistory(spark, str(tmp_path))


def test_subscription_history_matches_sql(spark, messy_tables, any_size):
    versions_df = publishing.subscription_history(spark, messy_tables)
    assert_matches_sql(versions_df, messy_tables, publishing_sql.SUBSCRIPTION_HISTORY)


def test_full_change_log_merge_matches_sql(spark, messy_tables, any_size):
    merged_df = publishing.merge_subscription_changes(spark, messy_tables)
    assert_matches_sql(
        merged_df, messy_tables, publishing_sql.MERGE_SUBSCRIPTION_CHANGES
    )


def test_merge_is_order_independent_and_idempotent(spark, messy_tables, store):
    sources = Sources.at(spark, messy_tables)
    store.load(sources.subscriptions)
    store.merge(sources.changes.where("change_id > 100"))
    store.merge(sources.changes.where("change_id < 120"))

    assert store.merge(sources.changes).counts == MergeCounts(0, 0, 0)
    merged_df = format_report(store.read())
    assert_matches_sql(
        merged_df, messy_tables, publishing_sql.MERGE_SUBSCRIPTION_CHANGES
    )


def test_merge_is_atomic_and_reports_row_counts(spark, store, subscriptions):
    store.load(subscriptions)
    base_files = set(store.read().inputFiles())
    changes_df = create_change_log(
        spark,
        (1, "update", (101, 1)),
        (2, "update", (200, 2)),
        (3, "delete", (102,)),
        (4, "delete", (201,)),
    )
    with interrupt_before_completion_marker(), pytest.raises(Stopped):
        store.merge(changes_df)
    assert_rows_equal(store.read(), subscriptions)

    assert store.merge(changes_df).counts == MergeCounts(
        inserted=1, updated=1, deleted=1
    )
    assert base_files & set(store.read().inputFiles())


@pytest.mark.parametrize("listed_keys", [500, 5])
def test_merge_writes_only_changed_rows(spark, store, tmp_path, listed_keys):
    store.load(create_dataframe(spark, "subscriptions", [(i, 1) for i in range(5000)]))
    base_files = set(tmp_path.rglob("*.parquet"))

    with mock.patch.object(keyed, "MOST_LISTED_KEYS", listed_keys):
        result = store.merge(
            create_change_log(spark, *[(i, "update", (50 * i, 2)) for i in range(100)])
        )

    new_files = set(tmp_path.rglob("*.parquet")) - base_files
    assert (
        sum(pq.read_metadata(path).num_rows for path in new_files)
        == result.counts.updated
        == 100
    )
    assert_rows_equal(
        store.read().groupBy("customer_id").count(), [(1, 4900), (2, 100)]
    )


@pytest.mark.parametrize("share, keeps_base", [(0, False), (100, True)])
def test_change_parts_over_limit_are_merged_or_compacted(
    spark, store, monkeypatch, share, keeps_base
):
    monkeypatch.setattr(subscription_store, "MOST_CHANGE_PARTS", 2)
    monkeypatch.setattr(subscription_store, "COMPACTION_SHARE", share)
    store.load(create_dataframe(spark, "subscriptions", [(1, 1), (2, 1), (None, 1)]))
    base_files = set(store.read().inputFiles())
    for change in (5, "delete", (1,)), (6, "update", (2, 9)), (4, "update", (1, 8)):
        store.merge(create_change_log(spark, change))
    assert_rows_equal(
        store.read().select("subscription_id", "customer_id"), [(2, 9), (None, 1)]
    )
    assert (base_files <= set(store.read().inputFiles())) == keeps_base


def test_paused_backfill_resumes_on_next_run(spark, messy_tables, tmp_path, history):
    progress_df = publishing.backfill_months(spark, messy_tables, target=str(tmp_path))

    assert_matches_sql(progress_df, messy_tables, publishing_sql.BACKFILL_MONTHS)
    assert_matches_sql(
        format_report(history.read()), messy_tables, revenue_sql.MRR_EXTENSION
    )


def test_backfill_retries_partial_batch_and_preserves_completed_months(
    history, customers, subscriptions, tmp_path
):
    with interrupt_before_completion_marker("release-000002"), pytest.raises(Stopped):
        history.backfill(customers, subscriptions, AS_OF, months_per_step=2)
    committed_files = set(history.read().inputFiles())

    written_months = history.backfill(customers, subscriptions, AS_OF)

    assert written_months == [date(2024, month, 1) for month in (3, 4, 5, 6)]
    assert list(history.completed().values()) == [1, 1, 2, 2, 2, 2]
    assert committed_files < set(history.read().inputFiles())
    assert_rows_equal(history.read(), mrr_extension(customers, subscriptions, AS_OF))
    assert history.read([date(2024, 5, 1)]).count() == 2

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert history.backfill(customers, subscriptions, AS_OF) == []
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_incremental_refresh_matches_full_rebuild(
    spark, messy_tables, tmp_path, history
):
    restated_df = publishing.refresh_mrr_extension(
        spark, messy_tables, target=str(tmp_path)
    )

    assert_matches_sql(restated_df, messy_tables, publishing_sql.REFRESH_MRR_EXTENSION)
    rebuild_sql = f"""
        WITH changed AS MATERIALIZED ({CHANGED_SUBSCRIPTIONS})
        FROM (WITH subscriptions AS (FROM changed) FROM ({revenue_sql.MRR_EXTENSION}))
    """
    assert_matches_sql(format_report(history.read()), messy_tables, rebuild_sql)


def test_refresh_rewrites_only_changed_months(spark, history, customers, subscriptions):
    history.backfill(customers, subscriptions, AS_OF)
    first_quarter = [date(2024, month, 1) for month in (1, 2, 3)]
    unchanged_files = set(history.read(first_quarter).inputFiles())
    changes_df = create_change_log(
        spark,
        (5, "update", SUBSCRIPTIONS[0]),
        (6, "delete", (107,)),
        (7, "delete", (108,)),
    )
    with interrupt_before_completion_marker(), pytest.raises(Stopped):
        history.refresh(customers, changes_df)

    assert_rows_equal(
        history.refresh(customers, changes_df),
        [
            (JAN, 2, 2, 500, 500),
            (FEB, 3, 3, 400, 400),
            (MAR, 3, 3, 450, 450),
            (MAY, 2, 0, 520, 0),
            (JUN, 3, 1, 580, 60),
        ],
    )
    assert set(history.read(first_quarter).inputFiles()) == unchanged_files

    refreshed_files = set(history.read().inputFiles())
    history.refresh(
        customers,
        changes_df.union(create_change_log(spark, (1, "update", SUBSCRIPTIONS[6]))),
    )
    history.refresh(
        customers, create_change_log(spark, (2, "update", SUBSCRIPTIONS[7]))
    )
    assert set(history.read().inputFiles()) == refreshed_files


def test_refresh_scans_history_once_and_reads_totals_from_manifest(
    spark, history, customers, subscriptions
):
    history.backfill(customers, subscriptions, AS_OF)
    with mock.patch.object(history, "read", wraps=history.read) as read_spy:
        restated_df = history.refresh(
            customers, create_change_log(spark, (1, "delete", (109,)))
        )
    assert read_spy.call_args_list == [mock.call(), mock.call([date(2024, 6, 1)])]
    assert restated_df.inputFiles() == []
    assert_rows_equal(history.totals(), history.progress().drop("run_no"))


def test_backfill_and_refresh_shuffle_only_a_fraction_of_history(
    spark, history, as_if_huge
):
    rows = [(i or None, i, "team", "2020-07-01", None, 1) for i in range(1000)]
    customers_df = create_dataframe(spark, "customers", [])
    with finished_stages(spark) as stages:
        history.backfill(
            customers_df, create_dataframe(spark, "subscriptions", rows), AS_OF, None
        )
        history.refresh(customers_df, create_change_log(spark, (1, "delete", (999,))))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000 * 48 / 3
    remaining_df = create_dataframe(spark, "subscriptions", rows[:-1])
    assert_rows_equal(history.read(), mrr_extension(customers_df, remaining_df, AS_OF))


@pytest.mark.parametrize("most_words, most_suspects", [(2**22, 1500), (1, 10_001)])
def test_split_by_keys_preserves_rows_with_no_false_negatives(
    spark, monkeypatch, most_words, most_suspects
):
    monkeypatch.setattr(keyed, "MOST_WORDS", most_words)
    stored_df = spark.range(10_001).selectExpr("int(nullif(id, 10000)) AS id")
    candidates_df, unmatched_df = keyed.split_by_keys(stored_df, spark.range(1000))
    assert_rows_equal(candidates_df.union(unmatched_df), stored_df)
    assert unmatched_df.where("id < 1000").isEmpty()
    assert candidates_df.count() <= most_suspects
