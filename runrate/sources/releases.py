"""Atomically replace a folder's contents without deleting or overwriting files.

Each write goes to the folder's next numbered *release* and finishes by creating a commit marker.
Readers use the latest release with a marker, so a failed job has no visible effect and earlier
results remain readable during a write. Concurrent writers to one folder are not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from runrate.sources import files
from runrate.sources.scratch import store

RELEASE_PREFIX = "release-"
COMPLETE_MARKER = "_COMPLETE"
MANIFEST = "manifest.json"
_PART_COLUMN = "_part"

PartName = str | int | date
ManifestMetadata = Mapping[str, Any]


def _list_release_numbers(spark: SparkSession, root: str) -> list[int]:
    matches = map(
        re.compile(rf"{RELEASE_PREFIX}(\d+)").fullmatch, files.list_names(spark, root)
    )
    return sorted(int(match[1]) for match in matches if match)


def _release_folder(root: str, number: int) -> str:
    return f"{root}/{RELEASE_PREFIX}{number:06d}"


def current_release(spark: SparkSession, root: str) -> str | None:
    """Return the folder of the latest committed release under ``root``, or None."""
    for number in reversed(_list_release_numbers(spark, root)):
        folder = _release_folder(root, number)
        if files.exists(spark, f"{folder}/{COMPLETE_MARKER}"):
            return folder
    return None


@contextmanager
def new_release(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new release folder under ``root`` and commit it if the block succeeds."""
    folder = _release_folder(
        root, max(_list_release_numbers(spark, root), default=0) + 1
    )
    yield folder
    files.create_text(spark, f"{folder}/{COMPLETE_MARKER}", "")


def publish(root: str, **datasets: DataFrame) -> dict[str, DataFrame]:
    """Write the datasets to named subfolders of a single release and read them back."""
    spark = next(iter(datasets.values())).sparkSession
    with new_release(spark, root) as folder:
        return {name: store(df, f"{folder}/{name}") for name, df in datasets.items()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a dataset from the current release under ``root``."""
    return spark.read.parquet(published_path(spark, root, name))


def published_path(spark: SparkSession, root: str, name: str) -> str:
    """Return the path of ``name`` in the current release under ``root``."""
    folder = current_release(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return f"{folder}/{name}"


def list_superseded_releases(spark: SparkSession, root: str) -> list[str]:
    """List older release folders under ``root`` that the current release does not reference.

    The library never deletes them, because only their owner knows when all readers have finished.
    """
    current = current_release(spark, root)
    if current is None:
        return []
    folders = [
        _release_folder(root, number) for number in _list_release_numbers(spark, root)
    ]
    is_partitioned = files.exists(spark, f"{current}/{MANIFEST}")
    partitions = PartedTable(spark, root).manifest().parts if is_partitioned else {}
    referenced = {f"{root}/{path.partition('/')[0]}" for path in partitions.values()}
    return [
        folder
        for folder in folders[: folders.index(current)]
        if folder not in referenced
    ]


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a :class:`PartedTable`: schema, partition paths and writer metadata."""

    schema: dict[str, Any] | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class PartedTable:
    """A Parquet table of named partitions, such as months, that can be replaced independently.

    A release contains only the rewritten partitions and a manifest that also references unchanged
    partitions in earlier releases. Progress metadata lives in the manifest, so it is always
    consistent with the data. Files are sorted by ``sort_columns`` so that filters on those columns
    can skip pages.
    """

    def __init__(self, spark: SparkSession, root: str, *sort_columns: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._order = sort_columns

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return current_release(self.spark, self.root) is not None

    def manifest(self) -> Manifest:
        """Return the current manifest, which is empty before the first commit."""
        folder = current_release(self.spark, self.root)
        if folder is None:
            return Manifest()
        return Manifest(
            **json.loads(files.read_text(self.spark, f"{folder}/{MANIFEST}"))
        )

    def read(
        self,
        partitions: Collection[PartName] | None = None,
        state: Manifest | None = None,
    ) -> DataFrame:
        """Read all or selected partitions from the ``state`` snapshot, by default the latest."""
        manifest = state or self.manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been stored under {self.root}")
        names = (
            manifest.parts
            if partitions is None
            else manifest.parts.keys() & map(str, partitions)
        )
        paths = [f"{self.root}/{manifest.parts[name]}" for name in sorted(names)]
        schema = StructType.fromJson(manifest.schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        rows: DataFrame,
        partition: Column | str,
        replacing: Collection[PartName] = (),
        notes: ManifestMetadata | Callable[[DataFrame], ManifestMetadata] | None = None,
    ) -> None:
        """Atomically write ``rows``, replacing their partitions and any listed in ``replacing``.

        Args:
            rows: The data to write. It is not shuffled: each task writes one file per table
                partition that it has rows for.
            partition: A partition name for all rows, or an expression giving each row's partition.
            replacing: Partitions to drop even if no new rows belong to them.
            notes: Metadata entries to set in the manifest, or a function that computes them from
                the newly written rows.
        """
        previous = self.manifest()
        dropped = set(map(str, replacing))
        with new_release(self.spark, self.root) as folder:
            written = self._write(rows, partition, f"{folder}/rows")
            if callable(notes):
                notes = notes(
                    self.read(state=Manifest(rows.schema.jsonValue(), written))
                )
            retained = {
                name: path
                for name, path in previous.parts.items()
                if name not in dropped
            }
            manifest = Manifest(
                rows.schema.jsonValue(),
                retained | written,
                {**previous.notes, **(notes or {})},
            )
            files.create_text(
                self.spark, f"{folder}/{MANIFEST}", json.dumps(asdict(manifest))
            )

    def _write(
        self, rows: DataFrame, partition: Column | str, path: str
    ) -> dict[str, str]:
        relative_path = path.removeprefix(f"{self.root}/")
        if isinstance(partition, str):
            sorted_df = rows.sortWithinPartitions(*self._order) if self._order else rows
            sorted_df.write.parquet(path, compression=files.TABLE_CODEC)
            return {partition: relative_path}
        sorted_df = rows.withColumn(_PART_COLUMN, partition).sortWithinPartitions(
            _PART_COLUMN, *self._order
        )
        sorted_df.write.parquet(
            path, partitionBy=_PART_COLUMN, compression=files.TABLE_CODEC
        )
        prefix = f"{_PART_COLUMN}="
        folders = [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{relative_path}/{name}" for name in folders
        }
