"""A persisted clustering that is updated incrementally as points are inserted, moved and deleted.

State is kept in five tables, each sorted by its lookup key so that updates avoid full scans:

``positions``  the coordinates of each point id, used to find the blocks it leaves when it moves
``blocks``     the locally clustered blocks
``links``      pairs of fragments that share a core point, with their cluster; stored under both endpoints' blocks
``extents``    the blocks in which each cluster has links
``labels``     the final cluster assignments

A batch appends to the tables in this order. Each step reads only what earlier steps persisted, so it can be resumed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY
from pointshoal.operators.changes import get_latest_changes
from pointshoal.operators.clustering.blocks import cluster_blocks, replicate_to_blocks
from pointshoal.operators.clustering.fragments import (
    label_home_rows,
    resolve_anchors_from_roots,
)
from pointshoal.operators.clustering.rule import DensityRule
from pointshoal.operators.components import lowest_connected
from pointshoal.operators.key_set import KeySet
from pointshoal.operators.relational import replicate_per_value
from pointshoal.operators.skew import Lookup
from pointshoal.sources import filesystem
from pointshoal.sources.delta_table import DeltaTable
from pointshoal.staging import scratch_scope, stage, stage_with_count

_BLOCK_COLUMNS = ["_block0", "_block1"]
_ENDPOINT_COLUMNS = [*_BLOCK_COLUMNS, "_fragment"]
_LINK_COLUMNS = [*_ENDPOINT_COLUMNS, "other"]

_BLOCK_KEY_SCHEMA = "_block0 double, _block1 double"
_POSITION_SCHEMA = "point_id long, x double, y double, is_present boolean"
_BLOCK_SCHEMA = (
    f"point_id long, x double, y double, {_BLOCK_KEY_SCHEMA}, _home boolean, _shared boolean, "
    "flag string, _fragment long, _rivals array<long>"
)
_LINK_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, _fragment long, other struct<{_BLOCK_KEY_SCHEMA}, _fragment long>, anchor_id long"
_EXTENT_SCHEMA = f"anchor_id long, {_BLOCK_KEY_SCHEMA}"
_LABEL_SCHEMA = "point_id long, anchor_id long, flag string, changed_in string"

# Points without valid coordinates are hashed into this many sentinel blocks at infinity and labelled as noise.
_BLOCKS_AT_INFINITY = 1 << 20
# At or above this ratio of edits to stored positions, a full rebuild is cheaper than an incremental update.
REBUILD_SHARE = 0.25


@dataclass(frozen=True)
class _StoreTables:
    positions: DeltaTable
    blocks: DeltaTable
    links: DeltaTable
    extents: DeltaTable
    labels: DeltaTable


def _shared_core_links(blocks: DataFrame) -> DataFrame:
    """Link fragments that share a core point. A point is in few blocks and fragments, so collected sets stay small."""
    cores = blocks.filter("flag = 'core' AND _shared").groupBy("point_id")
    endpoints = cores.agg(F.collect_set(F.struct(*_ENDPOINT_COLUMNS)).alias("ends"))
    pairs = endpoints.withColumn("one", F.explode("ends")).withColumn(
        "other", F.explode("ends")
    )
    return pairs.filter("one <> other").select("one.*", "other")


def _with_anchors(links: DataFrame) -> DataFrame:
    """Add ``anchor_id``, the connected component root, to links marked ``is_now``; other links get null."""
    links, n_links = stage_with_count(links)
    edges = links.filter("is_now AND _fragment < other._fragment").selectExpr(
        "_fragment src", "other._fragment dst"
    )
    roots = Lookup(
        lowest_connected(edges, contracted=True, at_most=n_links), ["vertex"]
    ).renamed(vertex="_fragment")
    return roots.join(links, "left").withColumn(
        "anchor_id", F.expr("if(is_now, coalesce(root, _fragment), NULL)")
    )


@dataclass(frozen=True)
class _InitialLoad:
    """Computes the rows that the first batch appends to each table."""

    tables: _StoreTables
    rule: DensityRule
    batch: str

    @cached_property
    def _edits(self) -> DataFrame:
        return self.tables.positions.written_in(self.batch)

    def _copies(self, positions: DataFrame) -> DataFrame:
        points = positions.filter("is_present").select("point_id", *XY)
        bucket = F.pmod(F.hash("point_id"), F.lit(_BLOCKS_AT_INFINITY))
        sentinel_block = {
            "_block0": F.lit(float("inf")),
            "_block1": bucket,
            "_home": F.lit(True),
        }
        invalid_points = points.filter(~self.rule.usable).withColumns(sentinel_block)
        return replicate_to_blocks(points, self.rule).unionByName(
            invalid_points, allowMissingColumns=True
        )

    def _clustered(self, replicas: DataFrame) -> DataFrame:
        noise = replicas.filter(~self.rule.usable).withColumns(
            {"flag": F.lit("noise"), "_fragment": F.col("point_id")}
        )
        return cluster_blocks(replicas.filter(self.rule.usable), self.rule).unionByName(
            noise, allowMissingColumns=True
        )

    def blocks(self) -> DataFrame:
        return self._clustered(self._copies(self._edits))

    def links(self) -> DataFrame:
        links = _shared_core_links(self.tables.blocks.written_in(self.batch)).distinct()
        return _with_anchors(links.withColumn("is_now", F.lit(True)))

    def extents(self) -> DataFrame:
        """Return the blocks where each cluster has links. Stale entries remain, but only cost an extra lookup."""
        return (
            self.tables.links.written_in(self.batch)
            .select("anchor_id", *_BLOCK_COLUMNS)
            .dropna()
            .distinct()
        )

    def labels(self) -> DataFrame:
        block_rows = self.tables.blocks.read()
        links = self.tables.links.read()
        anchors = resolve_anchors_from_roots(
            block_rows,
            links.selectExpr("_fragment AS vertex", "anchor_id AS root"),
            self.rule,
        )
        return label_home_rows(block_rows, anchors, "anchor_id", self.rule).withColumn(
            "changed_in", F.lit(self.batch)
        )


class _FullRebuild(_InitialLoad):
    """Recomputes the full contents of each table after a large batch."""

    def blocks(self) -> DataFrame:
        self.tables.positions.compact()
        return self._clustered(self._copies(self.tables.positions.read()))

    def labels(self) -> DataFrame:
        old_labels = self.tables.labels.read().toDF(
            "point_id", "old_anchor_id", "old_flag", "old_changed_in"
        )
        changed_in = F.expr(
            "if(anchor_id <=> old_anchor_id AND flag <=> old_flag, old_changed_in, changed_in)"
        )
        labels = (
            super()
            .labels()
            .join(old_labels, "point_id", "left")
            .withColumn("changed_in", changed_in)
        )
        return labels.select(
            "point_id", "anchor_id", "flag", "changed_in"
        ).dropDuplicates(["point_id"])


class _IncrementalUpdate(_InitialLoad):
    """Computes the rows that a subsequent batch changes in each table."""

    @cached_property
    def _touched(self) -> KeySet:
        """The keys of the blocks that the batch's points leave or enter."""
        old_positions = KeySet(self._edits, ["point_id"]).pick(
            self.tables.positions.read(before=self.batch)
        )
        return KeySet(
            self._copies(old_positions.unionByName(self._edits)), _BLOCK_COLUMNS
        )

    def blocks(self) -> DataFrame:
        new_rows = self._copies(self._edits)
        stored_rows = self._touched.pick(self.tables.blocks.read())
        unchanged_rows = stored_rows.filter("_home IS NOT NULL").join(
            self._edits, "point_id", "left_anti"
        )
        reclustered = self._clustered(
            stage(unchanged_rows.select(*new_rows.columns).unionByName(new_rows))
        )
        # A tombstone row ensures that a block is replaced even if its last point was removed.
        return reclustered.unionByName(self._touched.table, allowMissingColumns=True)

    def links(self) -> DataFrame:
        """Return the changed links, re-merging only the clusters that gain or lose a link."""
        neighbours = replicate_per_value(
            replicate_per_value(self._touched.table, "step0", (-1, 0, 1)),
            "step1",
            (-1, 0, 1),
        )
        neighbours = KeySet(
            neighbours.selectExpr(
                "_block0 + step0 AS _block0", "_block1 + step1 AS _block1"
            ),
            _BLOCK_COLUMNS,
        )
        stored_links = self.tables.links.read()
        new_links = _shared_core_links(neighbours.pick(self.tables.blocks.read()))
        all_links = stored_links.selectExpr(*_LINK_COLUMNS, "false AS is_now").union(
            new_links.selectExpr(*_LINK_COLUMNS, "true")
        )
        states = (
            self._touched.pick(all_links)
            .groupBy(_LINK_COLUMNS)
            .agg(F.collect_set("is_now").alias("states"))
        )
        changed, n_changed = stage_with_count(
            states.filter("size(states) = 1").selectExpr(
                *_LINK_COLUMNS, "states[0] AS is_now"
            )
        )
        if not n_changed:
            return stored_links.limit(0)

        changed = changed.union(
            changed.select("other.*", F.struct(*_ENDPOINT_COLUMNS), "is_now")
        )
        clusters = KeySet(
            neighbours.pick(stored_links).join(changed, _ENDPOINT_COLUMNS, "left_semi"),
            ["anchor_id"],
        )
        old_links = clusters.pick(
            KeySet(clusters.pick(self.tables.extents.read()), _BLOCK_COLUMNS).pick(
                stored_links
            )
        )
        links = (
            old_links.withColumn("is_now", F.lit(True))
            .unionByName(changed, allowMissingColumns=True)
            .groupBy(_LINK_COLUMNS)
        )
        links = links.agg(
            F.every("is_now").alias("is_now"), F.max("anchor_id").alias("old_anchor_id")
        )
        return _with_anchors(links).filter("NOT anchor_id <=> old_anchor_id")

    def labels(self) -> DataFrame:
        """Label the current and previous versions of the affected blocks in one grouped run and return the diff."""
        rule = replace(self.rule, by=["is_now"])
        relinked_blocks = self.tables.links.written_in(self.batch).select(
            _BLOCK_COLUMNS
        )
        affected = KeySet(self._touched.table.union(relinked_blocks), _BLOCK_COLUMNS)

        def read_both_versions(table: DeltaTable) -> DataFrame:
            current = table.read()
            previous = table.read(before=self.batch)
            return affected.pick(
                current.selectExpr("*", "true AS is_now").union(
                    previous.selectExpr("*", "false")
                )
            )

        block_rows = stage(
            read_both_versions(self.tables.blocks).drop(*XY, *_BLOCK_COLUMNS)
        )
        roots = read_both_versions(self.tables.links).selectExpr(
            "is_now", "_fragment AS vertex", "anchor_id AS root"
        )
        label = F.struct("anchor_id", "flag")
        is_now = F.col("is_now")
        states = label_home_rows(
            block_rows,
            resolve_anchors_from_roots(block_rows, roots, rule),
            "anchor_id",
            rule,
        ).groupBy("point_id")
        states = states.agg(
            F.max(F.when(is_now, label)).alias("now"),
            F.max(F.when(~is_now, label)).alias("before"),
        )
        return states.filter("NOT now <=> before").select(
            "point_id", "now.*", F.lit(self.batch).alias("changed_in")
        )


class ClusterStore:
    """Maintains cluster labels incrementally, at a cost that scales with the change rather than the store size.

    An update reclusters the blocks it touches, re-merges the fragments of clusters whose links changed, and
    relabels only those blocks and the ones in which a cluster id changed. A cluster is identified by its lowest core
    point id, ``anchor_id``, which unlike a sequential id is stable when other clusters are added or removed.

    A batch of at least ``REBUILD_SHARE`` of the store triggers a full rebuild, which gives the same result.
    """

    def __init__(self, spark: SparkSession, path: str, eps: float, min_points: int = 4):
        self._spark = spark
        self._rule = DensityRule(eps, min_points)
        self._tables = _StoreTables(
            DeltaTable(
                spark, f"{path}/positions", _POSITION_SCHEMA, ["point_id"], "is_present"
            ),
            DeltaTable(spark, f"{path}/blocks", _BLOCK_SCHEMA, _BLOCK_COLUMNS, "flag"),
            DeltaTable(
                spark, f"{path}/links", _LINK_SCHEMA, _LINK_COLUMNS, "anchor_id"
            ),
            DeltaTable(
                spark,
                f"{path}/extents",
                _EXTENT_SCHEMA,
                ["anchor_id", *_BLOCK_COLUMNS],
                "anchor_id",
            ),
            DeltaTable(spark, f"{path}/labels", _LABEL_SCHEMA, ["point_id"], "flag"),
        )
        settings = f"eps={float(eps)!r},min_points={min_points},layout=2"
        stored_settings = filesystem.list_child_names(spark, f"{path}/settings")
        if stored_settings and stored_settings != [settings]:
            raise ValueError(
                f"{path} was built with {stored_settings[0]}, not {settings}"
            )
        filesystem.touch(spark, f"{path}/settings/{settings}")

    def labels(self) -> DataFrame:
        """Return ``point_id, anchor_id, flag`` and ``changed_in``, the last batch to insert or relabel the point."""
        return self._tables.labels.read()

    def apply_changes(self, batch: int | str, changes: DataFrame) -> None:
        """Apply a change feed of upserts and deletes. See ``update`` for batch semantics."""
        is_present = F.when(F.col("change_kind") == "upsert", True)
        self._apply(
            batch, get_latest_changes(changes).withColumn("is_present", is_present)
        )

    def update(
        self, batch: int | str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Add or move the points ``point_id, x, y`` and drop those in ``deletes``.

        Repeating a ``batch`` does nothing. An interrupted one is finished by the next call, whatever its batch.
        """
        edits = upserts.select("point_id", *XY, F.lit(True).alias("is_present"))
        if deletes is not None:
            edits = edits.unionByName(
                deletes.select("point_id"), allowMissingColumns=True
            )
        self._apply(batch, edits)

    def _apply(self, batch: int | str, edits: DataFrame) -> None:
        self._catch_up()
        self._tables.positions.append(batch, lambda: edits)
        self._catch_up()

    def _catch_up(self) -> None:
        """Bring the derived tables up to date with the latest batch in ``positions``."""
        tables = self._tables
        batch = self._tables.positions.last_batch()
        if batch == tables.labels.last_batch():
            return
        if tables.positions.is_new(before=batch):
            strategy = _InitialLoad(tables, self._rule, batch)
            write = DeltaTable.append
        elif tables.positions.growth(batch) >= REBUILD_SHARE:
            strategy = _FullRebuild(tables, self._rule, batch)
            write = DeltaTable.replace
        else:
            strategy = _IncrementalUpdate(tables, self._rule, batch)
            write = DeltaTable.append
        with scratch_scope(self._spark):
            write(tables.blocks, batch, strategy.blocks)
            write(tables.links, batch, strategy.links)
            write(tables.extents, batch, strategy.extents)
            write(tables.labels, batch, strategy.labels)
