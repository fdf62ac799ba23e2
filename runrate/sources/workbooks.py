"""Decode XLSX files in parallel into one table of cells. Each file is handled by a single task."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sha2, struct, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from runrate.functions.cells import HEADER_ROW, as_number
from runrate.functions.shipping import register_pickle_by_value
from runrate.operators.skew import lookup_join
from runrate.sources.files import FILES_OF_ANY_AGE
from runrate.sources.scratch import materialize
from runrate.sources.sizing import (
    is_broadcastable,
    materialize_unless_small,
    repartition_for_fanout,
)
from runrate.sources.xlsx import Workbook

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

CELLS_PER_BATCH = 20_000
FILE, UNREADABLE = "file", "unreadable"

# FILE and UNREADABLE rows are metadata, not cells: they hold a file's name and its digest or error.
# An error row has a sheet number only if the task has already emitted cells from that file.
_DECODED = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "kind": pa.string(),
        "cell_value": pa.string(),
    }
)

_FOLDER_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _to_uploads(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        xxhash64("path").alias("workbook_id"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        col("content").alias("file_bytes"),
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", **_FOLDER_OPTIONS)


def _find_empty_files(df: DataFrame) -> DataFrame:
    """Find zero-byte files so they can be reported. Spark lists them but returns no rows."""
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    if df.count() == len(uris):
        return df.limit(0)
    # Build a DataFrame directly from Spark's file index, keeping the listing in the JVM.
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_list = spark._jvm.scala.Predef.genericWrapArray(uris).toList()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uri_list, encoder).toDF(), spark
    )
    path = expr(
        "regexp_replace(url_decode(replace(value, '+', '%2B')), '^(\\\\w+:)///', '$1/')"
    )
    empty_files = uris_df.select(path.alias("path")).join(df, "path", "left_anti")
    return materialize(
        df.limit(0).unionByName(empty_files.withColumn("content", lit(b"")), True)
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.xlsx`` files under ``folder`` as a workbooks table, using path hashes as IDs."""
    files_df = _list_files(spark, folder)
    return _to_uploads(files_df.union(_find_empty_files(files_df)))


def read_empty_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the zero-byte files, which :func:`read_workbook_folder` keeps but streams skip."""
    return _to_uploads(_find_empty_files(_list_files(spark, folder)))


def stream_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of :func:`read_workbook_folder`. Zero-byte files are skipped."""
    reader = spark.readStream.options(**_FOLDER_OPTIONS, **FILES_OF_ANY_AGE)
    return _to_uploads(reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA))


def content_digest() -> Column:
    """Return the SHA-256 digest that identifies a file by its content."""
    return sha2("file_bytes", 256).alias("digest")


def _record_batch(workbook_id: int, rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch([[workbook_id] * len(rows), *zip(*rows)], schema=_DECODED)


def _decode_file(
    workbook_id: int, file_name: str, digest: str, content: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield a file metadata record, then batches of cells, and an error record on failure."""
    yield _record_batch(workbook_id, [(None, file_name, None, None, FILE, digest)])
    last_sheet = None
    try:
        for cells in batched(Workbook(content).cells(), CELLS_PER_BATCH):
            last_sheet = cells[-1][0]
            yield _record_batch(workbook_id, cells)
    except MemoryError:
        # Decoding is incremental, so this is a task failure, not a bad file. Let Spark retry.
        raise
    except Exception as error:
        reason = f"{type(error).__name__}: {error}"
        log.warning("could not read %s (%s)", file_name, reason)
        yield _record_batch(
            workbook_id, [(last_sheet, file_name, None, None, UNREADABLE, reason)]
        )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for upload in zip(*batch.columns):
            yield from _decode_file(*[value.as_py() for value in upload])


@dataclass(frozen=True)
class DecodedWorkbooks:
    """The materialized result of decoding a batch of files.

    ``records`` holds all decoded records, while ``readable`` excludes partially decoded files.
    """

    records: DataFrame
    readable: DataFrame

    @classmethod
    def of(cls, workbooks: DataFrame) -> "DecodedWorkbooks":
        """Decode a workbooks table. Unreadable files are reported without failing the job."""
        # Decode in the scan tasks, unless the input is too small to use all cores.
        if is_broadcastable(workbooks):
            workbooks = repartition_for_fanout(workbooks, "workbook_id")
        uploads = workbooks.select(
            "workbook_id", "file_name", content_digest(), "file_bytes"
        )
        records = materialize(
            uploads.mapInArrow(_decode_files, from_arrow_schema(_DECODED))
        )
        errors_df = records.where(col("kind") == UNREADABLE)
        n_failed, n_partial = errors_df.agg(count("*"), count("sheet_no")).first()
        if n_failed:
            log.warning(
                "%d files are not readable XLSX files and add nothing", n_failed
            )
        if not n_partial:
            return cls(records, records)
        failed_ids = materialize_unless_small(errors_df.select("workbook_id"))
        return cls(
            records, lookup_join(records, failed_ids, ["workbook_id"], "left_anti")
        )

    def _about_files(self, kind: str, alias: str) -> DataFrame:
        return self.records.where(col("kind") == kind).select(
            "workbook_id",
            col("sheet_name").alias("file_name"),
            col("cell_value").alias(alias),
        )

    @property
    def files(self) -> DataFrame:
        """``workbook_id``, ``file_name`` and ``digest`` of every file."""
        return self._about_files(FILE, "digest")

    @property
    def unreadable(self) -> DataFrame:
        """``workbook_id``, ``file_name`` and ``error`` of each file that could not be read."""
        return self._about_files(UNREADABLE, "error")

    @property
    def cells(self) -> DataFrame:
        """Cells with their workbook and sheet IDs, in the schema the sheet operators expect."""
        return self.readable.where(~col("kind").isin(FILE, UNREADABLE)).withColumn(
            "sheet_id", struct("workbook_id", "sheet_no")
        )

    @property
    def sheets(self) -> DataFrame:
        """Non-empty sheets with their ``row_count``, in the schema the sheet operators expect."""
        return self.cells.groupBy(
            "sheet_id", col("workbook_id").alias("book_id"), "sheet_no", "sheet_name"
        ).agg((F.max("row_no") - HEADER_ROW).alias("row_count"))

    @property
    def typed_cells(self) -> DataFrame:
        """Cells with numbers in ``number_value`` and all other values in ``text_value``."""
        return self.cells.select(
            "workbook_id",
            "sheet_no",
            "sheet_name",
            "row_no",
            "col_no",
            "kind",
            when(col("kind") != "number", col("cell_value")).alias("text_value"),
            as_number().alias("number_value"),
        )
