"""Base class for streaming jobs: starting queries, resuming them and writing micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runrate.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that updates stored tables and resumes from the checkpoint in ``target``."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = str(target)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. For aggregations, batches contain the updated rows."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a restart may replay the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every ``interval`` ("1 minute") or runs until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, batch_id)
