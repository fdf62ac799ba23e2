"""Streaming jobs that incrementally maintain tables from ledger entries.

Results do not depend on arrival order or batch size. Every job pre-aggregates each batch by key
on the map side before the shuffle, so a hot account key cannot overload a single task.
"""

from abc import abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from runrate.functions.columns import sum_columns
from runrate.functions.money import coalesce_zero
from runrate.functions.movements import is_movement
from runrate.operators.accounts import filter_with_customer_id, build_profiles
from runrate.operators.bridge import movement_totals, pivot_movements
from runrate.operators.ledger import DEDUP_ORDER_COLUMNS
from runrate.sources.keyed import UpsertTable
from runrate.sources.scratch import materialize
from runrate.streaming.job import StreamJob


def _get_latest_totals(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest running total per key, identified by the highest ``event_count``."""
    values = struct(*[name for name in updates.columns if name not in keys])
    latest = max_by(values, "event_count").alias("newest")
    return updates.groupBy(*keys).agg(latest).select(*keys, "newest.*")


class KeyedStreamJob(StreamJob):
    """Base class for jobs that upsert each batch into one table. Set ``key`` for large tables."""

    key: str | None = None

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.table = UpsertTable(spark, f"{target}/table", self.merge, self.key)

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge stored rows into one row per key."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MrrChangeStream(KeyedStreamJob):
    """Aggregates the four MRR movements by month. A late-arriving entry restates its month."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return movement_totals(stream)

    def merge(self, df: DataFrame) -> DataFrame:
        return _get_latest_totals(df, "month_start", "movement")

    def result(self) -> DataFrame:
        return pivot_movements(self.table.read()).drop("delta_mrr")


class CleanLedgerStream(KeyedStreamJob):
    """Deduplicates a stream with redeliveries and corrections to one row per ledger entry.

    The stored table is the job's only state, so corrections can arrive arbitrarily late.
    """

    key = "event_id"

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self._quarantine = UpsertTable(
            spark, f"{target}/quarantine", merge=lambda df: df
        )

    def quarantined(self) -> DataFrame:
        """Return the records quarantined for having a null ``event_id``."""
        return self._quarantine.read()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        has_id = col("event_id").isNotNull()
        self._quarantine.upsert(batch.where(~has_id), batch_id)
        valid_df = batch.where(has_id).withColumn("deliveries", lit(1))
        self.table.upsert(self.merge(valid_df), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("event_id")
            .agg(
                F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("winner"),
                *sum_columns("deliveries"),
            )
            .select(
                "event_id",
                "winner.customer_id",
                "winner.event_date",
                "winner.event_type",
                "winner.delta_mrr",
                "winner.recorded_at",
                "deliveries",
            )
        )


class CustomerBalanceStream(KeyedStreamJob):
    """Maintains each account's MRR balance and churn status from entries dated up to ``as_of``.

    Future-dated entries are stored by their effective date (``due``) and applied once the job
    runs with an ``as_of`` on or after that date. As a result, ``as_of`` must never move backward.

    ``on_change`` is called with the accounts updated by each batch and the batch ID. It may be
    called again for the last batch after a restart.
    """

    key = "customer_id"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        as_of: date,
        on_change: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        super().__init__(spark, target)
        self._as_of = as_of
        self._on_change = on_change
        if str(as_of) < (stored_as_of := self.table.notes().get("as_of", "")):
            raise ValueError(
                f"the balances in {target} already count entries through {stored_as_of}"
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_type = col("event_type")
        event_date = col("event_date")
        return filter_with_customer_id(stream.where(event_date.isNotNull())).select(
            "customer_id",
            event_date.alias("due"),
            coalesce_zero("delta_mrr").alias("balance"),
            lit(1).alias("event_count"),
            event_date.alias("last_event_date"),
            when(event_type == "churn", event_date).alias("left_on"),
            when(event_type.isin("new", "reactivation"), event_date).alias("came_on"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        upserted_df = self.table.upsert(
            self.merge(batch), batch_id, {"as_of": str(self._as_of)}
        )
        if self._on_change:
            changed_keys = upserted_df.where(isnull("due")).select("customer_id")
            self._on_change(self._balances(self.table.read(changed_keys)), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        future_due_date = when(col("due") > self._as_of, col("due")).alias("due")
        latest_dates = (
            F.max(name).alias(name)
            for name in ("last_event_date", "left_on", "came_on")
        )
        return df.groupBy("customer_id", future_due_date).agg(
            *sum_columns("balance", "event_count"), *latest_dates
        )

    def result(self) -> DataFrame:
        return self._balances(self.table.read())

    def _balances(self, stored_df: DataFrame) -> DataFrame:
        is_churned = coalesce(col("left_on") > col("came_on"), isnotnull("left_on"))
        effective_df = self.merge(stored_df).where(isnull("due"))
        return effective_df.withColumn("churned", is_churned).drop(
            "due", "left_on", "came_on"
        )


class SegmentChurnStream(KeyedStreamJob):
    """Aggregates churn per customer segment over sliding windows with a one-day slide."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        customers: DataFrame,
        window_days: int = 7,
    ) -> None:
        super().__init__(spark, target)
        self._segments = materialize(build_profiles(customers, ["segment"]))
        self._window_days = window_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        lost_mrr = -col("delta_mrr")
        return stream.where(
            is_movement("churn") & col("event_date").isNotNull()
        ).select(
            "customer_id",
            "event_date",
            lit(1).alias("churn_events"),
            lost_mrr.alias("churn_mrr"),
            lost_mrr.alias("largest_loss"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        daily_account_totals = self._totals(batch, "customer_id", "event_date")
        daily_segment_totals = self._totals(
            daily_account_totals.join(self._segments, "customer_id", "left"),
            "event_date",
            "segment",
        )
        windowed_df = daily_segment_totals.withColumn(
            "days_ahead", explode(lit(list(range(self._window_days))))
        ).withColumn("window_end", date_add("event_date", "days_ahead"))
        self.table.upsert(self.merge(windowed_df), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return self._totals(df, "window_end", "segment")

    @staticmethod
    def _totals(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *sum_columns("churn_events", "churn_mrr"),
            F.max("largest_loss").alias("largest_loss"),
        )


class WinbackStream(KeyedStreamJob):
    """Matches each churn to the same account's first reactivation within ``within_days``.

    State is keyed by account and by a time bucket spanning that window. It holds the churn dates
    in the bucket and the reactivation dates in that bucket or the next. Events may arrive in any
    order, and each state row is bounded by those dates, however many entries the account has.
    """

    def __init__(self, spark: SparkSession, target: str, within_days: int = 90) -> None:
        super().__init__(spark, target)
        self._within_days = within_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        epoch_day = unix_date("event_date")
        is_churn = col("event_type") == "churn"
        bucket = floor(epoch_day / (self._within_days + 1))
        buckets = when(is_churn, array(bucket)).otherwise(array(bucket, bucket - 1))
        return (
            stream.dropna(subset=["customer_id", "event_date"])
            .where(col("event_type").isin("churn", "reactivation"))
            .withColumn("block", explode(buckets))
            .groupBy("customer_id", "block")
            .agg(
                collect_set(when(is_churn, epoch_day)).alias("churn_days"),
                collect_set(when(~is_churn, epoch_day)).alias("return_days"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        churn_day = col("left")
        returns_in_window = F.filter(
            "return_days",
            lambda day: day.between(churn_day, churn_day + self._within_days),
        )
        matches = (
            batch.withColumn("left", explode("churn_days"))
            .select(
                "customer_id",
                date_from_unix_date(churn_day).alias("churn_date"),
                date_from_unix_date(array_min(returns_in_window)).alias("return_date"),
            )
            .where(col("return_date").isNotNull())
        )
        self.table.upsert(matches, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        first_return_date = F.min("return_date").alias("return_date")
        return df.groupBy("customer_id", "churn_date").agg(first_return_date)

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "days_away", datediff("return_date", "churn_date").cast("long")
        )
