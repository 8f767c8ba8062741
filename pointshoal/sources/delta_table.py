"""A merge-on-read Parquet table in which each batch appends only the rows it changes."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointshoal.operators.relational import create_literal_df, union_all
from pointshoal.sources import filesystem

# Deltas are compacted into a new snapshot once their total size reaches that of the last snapshot. Until then, the
# most recent deltas are compacted together whenever a reader would have to open more than this many directories.
MAX_DELTAS = 8
# Rows per Parquet page. Files are sorted by key, so a lookup of a few keys reads only the pages that may contain them.
PAGE_ROWS = 2_000

_MERGED, _MERGED_SINCE = "_merged", "_since"
# Directory name suffix for a batch that overwrites the whole table.
_SNAPSHOT_SUFFIX = ".whole"
# Name prefix of an empty marker file; the rest of the name is the directory's row count.
_ROW_COUNT_PREFIX = "_rows-"


def validate_batch_name(batch: int | str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", str(batch)):
        raise ValueError(
            f"a batch name consists of letters, digits, '_' and '-', unlike {batch!r}"
        )


class _BatchDirectory(NamedTuple):
    number: int
    batch: str
    is_whole: bool = False

    @classmethod
    def named(cls, number: int, name: str) -> _BatchDirectory:
        return cls(
            number, name.removesuffix(_SNAPSHOT_SUFFIX), name.endswith(_SNAPSHOT_SUFFIX)
        )

    @property
    def first_covered(self) -> int:
        """The lowest sequence number this directory covers; it supersedes earlier directories from that number on."""
        if self.batch.startswith(_MERGED_SINCE):
            return int(self.batch.removeprefix(_MERGED_SINCE))
        return 0 if self.is_whole or self.batch == _MERGED else self.number


@dataclass(frozen=True)
class DeltaTable:
    """A table with one ``<number>.<batch>`` directory per batch, whose rows replace earlier rows with the same ``keys``.

    Keys are never null. A row with a null ``live_col`` is a tombstone for its key. Keys listed in ``partition_by``
    are written as partition directories. Committed directories are immutable, so readers always see complete
    batches. Directories before the last ``_merged`` one may be deleted, as may those from ``n`` up to a ``_since<n>``.
    A ``<number>.<batch>.whole`` directory is a full snapshot, so it also counts as a ``_merged`` one.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    live_col: str
    partition_by: Sequence[str] = ()

    def read(self, before: int | str | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``."""
        return self._latest(self._needed(before)).filter(F.isnotnull(self.live_col))

    def is_new(self, before: int | str | None = None) -> bool:
        """Return whether the table has no committed batches, optionally as of the start of batch ``before``."""
        return not self._needed(before)

    def last_batch(self) -> str | None:
        batch_dirs = (
            batch_dir
            for batch_dir in reversed(self._folders())
            if not batch_dir.batch.startswith("_")
        )
        return next(
            (
                batch_dir.batch
                for batch_dir in batch_dirs
                if self._is_finished(batch_dir)
            ),
            None,
        )

    def written_in(self, batch: int | str) -> DataFrame | None:
        """Return the rows written by ``batch``, or None if it has not been committed."""
        matching_dirs = (
            batch_dir for batch_dir in self._folders() if batch_dir.batch == str(batch)
        )
        return next(
            (
                self._open(batch_dir)
                for batch_dir in matching_dirs
                if self._is_finished(batch_dir)
            ),
            None,
        )

    def append(self, batch: int | str, changed: Callable[[], DataFrame]) -> None:
        """Upsert the rows of ``changed()`` exactly once per ``batch``. Safe to retry after a failure at any point."""
        validate_batch_name(batch)
        if self.written_in(batch) is None:
            self._merge_if_due()
            self._write(str(batch), changed())

    def replace(
        self, batch: int | str, build_snapshot: Callable[[], DataFrame]
    ) -> None:
        """Overwrite the table with ``build_snapshot()``, with the same exactly-once guarantee as ``append``."""
        validate_batch_name(batch)
        if self.written_in(batch) is None:
            self._write(f"{batch}{_SNAPSHOT_SUFFIX}", build_snapshot())

    def compact(self) -> None:
        """Compact the current rows into a single directory, so that reads need no join."""
        if len(self._needed()) > 1:
            self._write(_MERGED, self.read())

    def growth(self, batch: int | str) -> float:
        """Return the ratio of the rows written by a committed batch to the rows in the directories active before it."""
        committed_dirs = (
            batch_dir
            for batch_dir in self._folders()
            if batch_dir.batch == str(batch) and self._is_finished(batch_dir)
        )
        return sum(map(self._n_rows, committed_dirs)) / max(
            sum(map(self._n_rows, self._needed(batch))), 1
        )

    def _merge_if_due(self) -> None:
        """Run size-tiered compaction if it is due.

        To limit write amplification, a directory is merged with later ones once their total size reaches its own.
        Size is the row count plus one, because the byte size of a small directory would be mostly file headers.
        """
        active_dirs = self._needed()
        sizes = [1 + self._n_rows(batch_dir) for batch_dir in active_dirs]
        if sizes and sum(sizes[1:]) >= sizes[0]:
            self._write(_MERGED, self.read().repartitionByRange(*self.keys))
        elif len(active_dirs) > max(MAX_DELTAS, 2):
            start = next(
                (i for i in range(1, len(sizes)) if sum(sizes[i + 1 :]) >= sizes[i]),
                len(sizes) - 2,
            )
            merged_df = self._latest(active_dirs[start:]).repartitionByRange(*self.keys)
            self._write(f"{_MERGED_SINCE}{active_dirs[start].first_covered}", merged_df)

    def _latest(self, batch_dirs: Iterable[_BatchDirectory]) -> DataFrame:
        """Return each key's rows from the latest directory that contains the key."""
        versioned_dfs = [
            self._open(batch_dir).withColumn("_version", F.lit(version))
            for version, batch_dir in enumerate(batch_dirs)
        ]
        if not versioned_dfs:
            return create_literal_df(self.spark, self.schema)
        df = union_all(versioned_dfs)
        if len(versioned_dfs) > 1:
            latest_versions = (
                union_all(versioned_dfs[1:])
                .groupBy(*self.keys)
                .agg(F.max("_version").alias("_latest"))
            )
            df = df.join(latest_versions, list(self.keys), "left").filter(
                "_version = coalesce(_latest, 0)"
            )
        return df.select(versioned_dfs[0].columns[:-1])

    def _write(self, name: str, df: DataFrame) -> None:
        df = df.to(StructType.fromDDL(self.schema)).sortWithinPartitions(*self.keys)
        new_dir = _BatchDirectory.named(
            max((batch_dir.number + 1 for batch_dir in self._folders()), default=0),
            name,
        )
        observation = Observation()
        location = self._location(new_dir)
        writer = df.observe(observation, F.count("*").alias("n")).write.partitionBy(
            *self.partition_by
        )
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(location)
        filesystem.touch(
            self.spark, f"{location}/{_ROW_COUNT_PREFIX}{observation.get['n']}"
        )

    def _n_rows(self, batch_dir: _BatchDirectory) -> int:
        for name in filesystem.list_child_names(self.spark, self._location(batch_dir)):
            if name.startswith(_ROW_COUNT_PREFIX):
                return int(name.removeprefix(_ROW_COUNT_PREFIX))
        return self._open(batch_dir).count()

    def _folders(self) -> list[_BatchDirectory]:
        name_parts = (
            name.split(".", 1)
            for name in filesystem.list_child_names(self.spark, self.path)
        )
        return sorted(
            _BatchDirectory.named(int(number), name) for number, name in name_parts
        )

    def _needed(self, before: int | str | None = None) -> list[_BatchDirectory]:
        """Return the active directories: those that are committed and not superseded by a later one."""
        earlier_dirs = takewhile(
            lambda batch_dir: before is None or batch_dir.batch != str(before),
            self._folders(),
        )
        active_dirs, min_covered = [], math.inf
        for batch_dir in reversed(list(earlier_dirs)):
            if batch_dir.number < min_covered and self._is_finished(batch_dir):
                active_dirs.insert(0, batch_dir)
                min_covered = batch_dir.first_covered
        return active_dirs

    def _location(self, batch_dir: _BatchDirectory) -> str:
        return f"{self.path}/{batch_dir.number:09d}.{batch_dir.batch}{_SNAPSHOT_SUFFIX if batch_dir.is_whole else ''}"

    def _is_finished(self, batch_dir: _BatchDirectory) -> bool:
        return filesystem.has_success_marker(self.spark, self._location(batch_dir))

    def _open(self, batch_dir: _BatchDirectory) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._location(batch_dir))
