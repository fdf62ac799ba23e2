"""Closing revenue per plan, updated incrementally from the subscription change stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from runrate.functions.columns import sum_columns
from runrate.functions.money import coalesce_zero
from runrate.jobs.subscription_store import SubscriptionStore
from runrate.operators.spans import live_on
from runrate.sources.releases import PartedTable
from runrate.streaming.job import StreamJob


class PlanRevenueStream(StreamJob):
    """Maintains the active subscription count and MRR per plan as of ``closing_day``.

    The first run loads the ``subscriptions`` snapshot, keyed by ID. Each batch then looks up the
    affected subscriptions, retracts their old contributions and adds the new ones. The totals
    record their closing day and source version, and are rebuilt when the closing day changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        subscriptions: DataFrame,
        closing_day: date,
    ) -> None:
        super().__init__(spark, target)
        self._exported = subscriptions
        self._closing_day = closing_day
        self._subscriptions = SubscriptionStore(spark, f"{target}/subscriptions")
        self._totals = PartedTable(spark, f"{target}/plan_totals")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self._subscriptions.exists():
            self._subscriptions.load(self._exported)
        # The totals are also stale if the job stopped between a batch's two writes.
        if self._totals.manifest().notes != self._basis():
            self._write_totals(self._contribution(self._subscriptions.read(), 1))
        return super().start(stream, trigger_interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        merge_result = self._subscriptions.merge(batch)
        retractions = self._contribution(merge_result.removed, -1)
        additions = self._contribution(merge_result.added, 1)
        self._write_totals(self.result().union(retractions).union(additions))

    def result(self) -> DataFrame:
        return self._totals.read()

    def _basis(self) -> dict[str, str | int]:
        return {
            "closing_day": str(self._closing_day),
            "version": self._subscriptions.version(),
        }

    def _write_totals(self, contributions: DataFrame) -> None:
        totals = contributions.groupBy("plan").agg(
            *sum_columns("active_subscriptions", "mrr")
        )
        self._totals.commit(
            totals.where("active_subscriptions > 0"), "all", notes=self._basis()
        )

    def _contribution(self, subscriptions: DataFrame, sign: int) -> DataFrame:
        return subscriptions.where(live_on(self._closing_day)).select(
            "plan",
            lit(sign).alias("active_subscriptions"),
            (coalesce_zero("price_mrr") * sign).alias("mrr"),
        )
