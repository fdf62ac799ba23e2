"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are kept there rather than on executors, so losing one costs nothing.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runrate-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a folder, schema or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def is_unique_name(name: str) -> bool:
    """Return whether ``name`` matches the format generated by :func:`unique_name`."""
    return re.fullmatch(r".+_[0-9a-f]{16}", name) is not None


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for persistent results."""
    return f"{get_shared_folder(spark)}/runrate/{unique_name(prefix)}"


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and read them back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to scratch storage so they can be reused without recomputation.

    This truncates lineage and gives Spark accurate size statistics, so it only broadcasts the
    result if it is actually small. The files are retained until the application or the enclosing
    :func:`scratch_scope` exits.
    """
    return store(rows, _scratch_path(rows.sparkSession), *partition_by)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate results it materialized."""
    path = _scratch_path(spark)
    with scratch_scope():
        return store(build(), path)


def _scratch_path(spark: SparkSession) -> str:
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/runrate")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return f"{folder.path}/rows"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data that this thread materialized inside the block.

    This prevents long-running jobs from accumulating scratch files.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of :func:`materialize` when row order must be preserved."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
