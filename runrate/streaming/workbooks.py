"""Streaming ingestion of spreadsheet files into the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from runrate.jobs.raw_tables import LOAD_ID, RawTables
from runrate.sources.workbooks import read_empty_workbooks
from runrate.streaming.job import StreamJob


class WorkbookLoadStream(StreamJob):
    """Appends each batch of files to ``tables``, loading each file once, and logs each upload.

    Unreadable files are logged and skipped. A failed table write stops the stream, so that a
    restart completes the batch without data loss. If the stream watches a directory, pass it as
    ``folder`` to log its zero-byte files as well.
    """

    def __init__(
        self,
        tables: RawTables,
        target: str,
        overrides: Mapping[str, str] | None = None,
        folder: str | None = None,
    ) -> None:
        super().__init__(tables.spark, target)
        self._tables = tables
        self._overrides = overrides
        self._folder = folder

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._folder:
            batch = read_empty_workbooks(self.spark, self._folder).union(batch)
        report = self._tables.append(batch, self._overrides)
        if report.failed:
            raise RuntimeError(
                f"batch {batch_id} could not be stored whole: {report.failed}"
            )

    def result(self) -> DataFrame:
        return self._tables.upload_log().drop(LOAD_ID, "digest")
