"""A small Parquet table, such as daily totals, with versioned partitions that are replaced atomically per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.operators.relational import create_literal_df
from pointshoal.sources import filesystem
from pointshoal.sources.delta_table import validate_batch_name

_VERSION_COL = "table_version"


@dataclass(frozen=True)
class PartitionedTable:
    """``schema`` includes ``partition_col``, which must be non-null and low-cardinality, such as a date.

    Each partition has one subdirectory per version; reads use the latest one marked as committed in ``_versions``.
    Written data is immutable, so readers always see complete batches. Superseded versions may be deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_col: str

    def read(self) -> DataFrame:
        paths = list(self._current_folders())
        if not paths:
            return create_literal_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop(_VERSION_COL)
        )

    def replace(
        self, batch_id: int | str, compute_updates: Callable[[], DataFrame]
    ) -> None:
        """Replace the partitions that ``compute_updates()`` returns rows for, exactly once per ``batch_id``.

        A failure at any point before the commit leaves reads unchanged, and the retry writes a new version.
        """
        validate_batch_name(batch_id)
        existing_versions = self._versions()
        if any(
            self._is_finished(version)
            for version in existing_versions
            if version.endswith(f".{batch_id}")
        ):
            return
        version = f"v{len(existing_versions):09d}.{batch_id}"
        filesystem.make_folder(self.spark, self._entry(version))
        updates_df = (
            compute_updates()
            .hint("rebalance", self.partition_col)
            .withColumn(_VERSION_COL, F.lit(version))
        )
        updates_df.write.parquet(
            self.path, "append", [self.partition_col, _VERSION_COL]
        )
        filesystem.mark_finished(self.spark, self._entry(version))

    def _current_folders(self) -> Iterator[str]:
        # Pin the snapshot version first, so a batch that commits during the listing is excluded entirely.
        snapshot_version = next(
            filter(self._is_finished, sorted(self._versions(), reverse=True)), ""
        )
        for partition in filesystem.list_child_names(self.spark, self.path):
            if partition.startswith(f"{self.partition_col}="):
                dir_names = filesystem.list_child_names(
                    self.spark, f"{self.path}/{partition}"
                )
                versions = sorted(
                    (name.removeprefix(f"{_VERSION_COL}=") for name in dir_names),
                    reverse=True,
                )
                for version in islice(
                    (
                        v
                        for v in versions
                        if v <= snapshot_version and self._is_finished(v)
                    ),
                    1,
                ):
                    yield f"{self.path}/{partition}/{_VERSION_COL}={version}"

    def _versions(self) -> list[str]:
        return filesystem.list_child_names(self.spark, f"{self.path}/_versions")

    def _entry(self, version: str) -> str:
        return f"{self.path}/_versions/{version}"

    def _is_finished(self, version: str) -> bool:
        return filesystem.has_success_marker(self.spark, self._entry(version))
