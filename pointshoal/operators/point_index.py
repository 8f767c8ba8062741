"""Exact nearest-neighbour and range-count joins for any density, distance and number of dimensions.

Points are partitioned into blocks of roughly equal size by a k-d tree fitted to a sample, much as Spark picks
range-partition bounds. Each query runs against its closest block (its home block) first, and is then sent only to
the blocks whose bounding box could still change the result.

The sample and tree sizes are capped, so on very large inputs a leaf can be too big for one task. Its points are then
hashed into several blocks that share its bounding box: leaf ``i`` of ``n`` has blocks ``i``, ``i + n``, ``i + 2n`` etc.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from pointshoal.functions.slots import ROUNDING_MARGIN
from pointshoal.kernels.arrays import (
    to_coordinate_array,
    expand_ranges,
    build_list_array,
    build_result_table,
)
from pointshoal.kernels.kdtree import BlockSearch, KdTree, build_tree
from pointshoal.kernels.metrics import GROUP_SPACING, UNLIMITED, Metric, euclidean
from pointshoal.operators.relational import group_into_tasks
from pointshoal.operators.skew import Lookup, deal
from pointshoal.staging import stage, stage_with_count, stage_with_metrics, staged_count

# Target number of points per block and of queries per task.
BLOCK_ROWS = 100_000
# Small inputs are still distributed across the cluster, down to this minimum block size.
MIN_BLOCK_ROWS = 1_000
# Queries per search chunk, which keeps working memory independent of the number of queries in a task.
QUERY_LOT = 1 << 15
# Caps on the number of leaves in the broadcast tree and on the sample collected to the driver.
MAX_LEAVES = 1 << 20
MAX_SAMPLE_ROWS = 1 << 22
_SAMPLE_ROWS_PER_BLOCK = 128
# Maximum number of search windows to broadcast when pre-filtering points for cross-block queries.
_MAX_WINDOWS = 200_000
# With more axes than this, nearly every point is close to its block's boundary, so the pre-filter does not help.
_MAX_WINDOW_AXES = 3
# Offsets below this may underflow to 0 when squared.
_UNDERFLOW_OFFSET = 2.0**-500

BLOCK_COL = "_block"


def _concat_pairs(pairs: Iterable[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Concatenate the (queries, leaves) chunks yielded by a tree traversal into one two-row array."""
    return np.hstack(
        [np.empty((2, 0), dtype=np.int64), *(np.array(pair[:2]) for pair in pairs)]
    )


def _iter_chunks(table: pa.Table) -> Iterator[pa.Table]:
    """Split a table into chunks. An empty table yields one empty chunk so that the task's result has a schema."""
    return (
        table.slice(start, QUERY_LOT)
        for start in range(0, max(table.num_rows, 1), QUERY_LOT)
    )


class _BroadcastTree:
    """A broadcast k-d tree, serialised as plain arrays so that executors can load it without this package."""

    def __init__(
        self,
        spark: SparkSession,
        tree: KdTree,
        blocks_per_leaf: np.ndarray | None = None,
    ):
        self._arrays = spark.sparkContext.broadcast((asdict(tree), blocks_per_leaf))

    @cached_property
    def value(self) -> KdTree:
        return KdTree(**self._arrays.value[0])

    def blocks_of(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every block of the given leaves, as (index into ``leaves``, block id) arrays."""
        first_block = np.searchsorted(self.value.leaves, leaves)
        leaf_idx, split_idx = expand_ranges(
            np.zeros_like(first_block), self._arrays.value[1][first_block]
        )
        return leaf_idx, first_block[leaf_idx] + split_idx * len(self.value.leaves)

    def visits(
        self, query_idx: np.ndarray, leaves: np.ndarray, home_block: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (query, leaf) pairs into (query, block) pairs, excluding ``home_block`` and sorted by query."""
        pair_idx, block_ids = self.blocks_of(leaves)
        query_idx = query_idx[pair_idx[block_ids != home_block]]
        block_ids = block_ids[block_ids != home_block]
        order = np.argsort(query_idx)
        return query_idx[order], block_ids[order]


@dataclass(frozen=True)
class _KnnQuery:
    """A query for the ``k`` nearest points, computed by merging per-block partial results."""

    k: int
    payload: list[str]
    metric: Metric
    slack: float
    answer_type: DataType
    gather = "flatten(collect_list(_answer))"
    is_news = "size(_answer) > 0"

    @property
    def combine(self) -> str:
        return f"slice(sort_array(concat(_answer, _more)), 1, {self.k})"

    def in_block(
        self, block: pa.Table, axes: list[str]
    ) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
        """Return a search function for one block. It tightens ``bound`` in place so that other blocks can be pruned."""
        block = block.sort_by(self.payload[0]) if self.payload else block
        block_search = BlockSearch(to_coordinate_array(block, axes), self.metric)

        def find_nearest(query_coords: np.ndarray, bound: np.ndarray) -> pa.Array:
            query_idx, row_idx, squared_distances = block_search.nearest(
                query_coords, self.k, bound, self.slack
            )
            fields = [
                pa.array(squared_distances),
                *(block[name].take(row_idx).combine_chunks() for name in self.payload),
            ]
            return build_list_array(
                query_idx,
                pa.StructArray.from_arrays(fields, ["squared", *self.payload]),
                len(bound),
            )

        return find_nearest

    def beyond(
        self,
        query_coords: np.ndarray,
        bound: np.ndarray,
        home_result: pa.Array,
        tree: KdTree,
        home_leaf: int,
    ) -> tuple:
        """Return the partial result and the (query, leaf) pairs that could still change it."""
        return home_result, _concat_pairs(
            tree.search(query_coords, bound, self.metric, self.slack)
        )


@dataclass(frozen=True)
class _RadiusWeightQuery:
    """A query for the total weight within a radius, computed by summing per-block partial results."""

    payload: list[str]
    answer_type = LongType()
    gather = "sum(_answer)"
    is_news = "_answer > 0"
    combine = "_answer + _more"

    def in_block(
        self, block: pa.Table, axes: list[str]
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        return BlockSearch(
            to_coordinate_array(block, axes), weights=block[self.payload[0]].to_numpy()
        ).weight_within

    def beyond(
        self,
        query_coords: np.ndarray,
        bound: np.ndarray,
        home_result: np.ndarray,
        tree: KdTree,
        home_leaf: int,
    ) -> tuple:
        """Return partial totals and boundary (query, leaf) pairs. Fully covered blocks are counted without a search."""
        total = np.zeros_like(home_result)
        query_idx, leaves = boundary_pairs = _concat_pairs(
            tree.cover(query_coords, bound, total)
        )
        total[query_idx[leaves == home_leaf]] += home_result[
            query_idx[leaves == home_leaf]
        ]
        return total, boundary_pairs


_IndexQuery = _KnnQuery | _RadiusWeightQuery


class PointIndex:
    """A block-partitioned index of points with finite coordinates. Queries match only within their ``by`` group.

    ``payload`` names the columns returned for each neighbour; the first one breaks ties. ``weight`` names the
    column that ``weight_within`` sums. Deduplicate coincident points first, as a search examines all tied points.
    Points and queries are read more than once, so stage them if they are expensive to compute.

    Attributes:
        points: The indexed points with their ``BLOCK_COL``. Using them as queries avoids routing and a second copy.
        n_blocks: The number of blocks.
    """

    def __init__(
        self,
        points: DataFrame,
        coords: Sequence[str],
        *,
        payload: Sequence[str] = (),
        by: Sequence[str] = (),
        weight: str | None = None,
        metric: Metric = euclidean,
    ):
        self._spark = points.sparkSession
        self._axes = ["_group", *coords] if by else list(coords)
        self._payload = list(payload)
        self._by = list(by)
        self._weight = weight
        self._metric = metric
        self._count = staged_count(points)
        if by:
            group_coord = F.monotonically_increasing_id() * GROUP_SPACING
            self._groups = Lookup(
                points.select(*by).distinct().withColumn("_group", group_coord), [], by
            )
        points = self._with_group(points)

        tree = self._fit_cuts(points)
        self.n_blocks = len(tree.leaves)
        self.points = points.withColumn(
            BLOCK_COL, self._route(_BroadcastTree(self._spark, tree), KdTree.leaf_of)
        )
        if self.n_blocks > 1:
            self.points = stage(self.points)
            blocks_per_leaf = self._split_leaves(self._fit_boxes(tree))
        else:
            tree.refit(tree.leaves, -np.inf, np.inf, self._count)
            blocks_per_leaf = np.ones(1, dtype=np.int64)
        self._tree = _BroadcastTree(self._spark, tree, blocks_per_leaf)

    def nearest(
        self,
        queries: DataFrame,
        k: int = 1,
        limit: Column | None = None,
        slack: float = 1.0,
        *,
        reread: bool = False,
        report: Sequence[str | Column] = (),
    ) -> DataFrame:
        """Add ``neighbours``: up to ``k`` structs of ``squared`` distance and payload, closest first.

        ``limit`` is the maximum squared distance. With ``slack`` above 1 the search is approximate: each neighbour
        may be up to that many times as far away as the true one. ``reread`` stages the result so that it is cheap to
        reuse. ``report`` acts as a ``select`` on the result, pushed down so that unused columns are not staged.
        """
        payload_fields = [
            StructField(name, self.points.schema[name].dataType)
            for name in self._payload
        ]
        neighbours_type = ArrayType(
            StructType([StructField("squared", DoubleType()), *payload_fields])
        )
        if not self._count:
            return queries.withColumn(
                "neighbours", F.array().cast(neighbours_type)
            ).select(*(report or ["*"]))
        query_spec = _KnnQuery(
            k, self._payload, self._metric, slack * slack, neighbours_type
        )
        return self._ask(queries, limit, query_spec, "neighbours", reread, report)

    def weight_within(
        self, queries: DataFrame, limit: Column, name: str, *, reread: bool = False
    ) -> DataFrame:
        """Add ``name``: the total weight of the points whose squared distance is at most ``limit``."""
        if not self._count:
            return queries.withColumn(name, F.lit(0).cast("long"))
        return self._ask(
            queries, limit, _RadiusWeightQuery([self._weight]), name, reread
        )

    def holding(self, points: DataFrame) -> PointIndex:
        """Return a copy with the same blocks for neighbour searches on a subset of the points. Extra columns are allowed."""
        subset_index = copy.copy(self)
        subset_index.points, subset_index._weight = points, None
        return subset_index

    def in_each_block(
        self, func: Callable[[pa.Table, Callable], pa.Table], schema: StructType
    ) -> DataFrame:
        """Call ``func(points, find_candidate_blocks)`` on each block.

        ``find_candidate_blocks(queries, bound, metric)`` returns the (query, other block) pairs left to search.
        """
        broadcast_tree = self._tree

        def process_block(block: pa.Table) -> pa.Table:
            def find_candidate_blocks(
                queries: np.ndarray, bound: np.ndarray, metric: Metric
            ) -> tuple[np.ndarray, np.ndarray]:
                return broadcast_tree.visits(
                    *_concat_pairs(broadcast_tree.value.search(queries, bound, metric)),
                    block[BLOCK_COL][0].as_py(),
                )

            return func(block, find_candidate_blocks)

        return group_into_tasks(
            self.points, F.col(BLOCK_COL), self.n_blocks
        ).applyInArrow(process_block, schema)

    def visit(
        self,
        visits: DataFrame,
        n_visits: int,
        columns: Sequence[str],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call ``func(queries, points)`` per target block, with the axes and ``columns`` of its candidate points.

        Each row of ``visits`` has the axes, a squared ``_bound``, a source block ``_from`` and a target block ``_visit``.
        """
        arrow_schema = to_arrow_schema(schema)

        def apply_if_nonempty(query_table: pa.Table, block: pa.Table) -> pa.Table:
            return (
                func(query_table, block)
                if query_table.num_rows and block.num_rows
                else arrow_schema.empty_table()
            )

        cogrouped = self._meet(
            visits, F.col("_visit"), n_visits, self._within_reach(visits), columns
        )
        return cogrouped.applyInArrow(apply_if_nonempty, schema)

    def _within_reach(self, visits: DataFrame) -> DataFrame:
        """Pre-filter the points to search windows: the bounding boxes of the query radii per source and target block.

        Queries from one block all lie on one side of the target, so each window covers only a thin boundary strip.
        """
        axes = self._axes if self._metric is euclidean else self._axes[:-1]
        if self._count <= 4 * BLOCK_ROWS or not 0 < len(axes) <= _MAX_WINDOW_AXES:
            return self.points
        radius = F.sqrt("_bound") * ROUNDING_MARGIN + _UNDERFLOW_OFFSET
        windows = visits.groupBy("_visit", "_from").agg(
            *(
                F.min(F.col(axis) - radius).alias(f"_low{i}")
                for i, axis in enumerate(axes)
            ),
            *(
                F.max(F.col(axis) + radius).alias(f"_high{i}")
                for i, axis in enumerate(axes)
            ),
        )
        windows, n_windows = stage_with_count(windows)
        if n_windows > _MAX_WINDOWS:
            return self.points
        range_conditions = (
            F.col(axis).between(F.col(f"_low{i}"), F.col(f"_high{i}"))
            for i, axis in enumerate(axes)
        )
        return self.points.join(
            F.broadcast(windows),
            [F.col(BLOCK_COL) == F.col("_visit"), *range_conditions],
            "left_semi",
        )

    def _with_group(self, df: DataFrame) -> DataFrame:
        if not self._by:
            return df
        return self._groups.join(df, "left").fillna({"_group": -GROUP_SPACING})

    def _fit_cuts(self, points: DataFrame) -> KdTree:
        n_points = self._count
        # The cost of range counting varies widely between blocks, so use several per core to balance the load.
        target_parallelism = self._spark.sparkContext.defaultParallelism * (
            4 if self._weight else 1
        )
        min_blocks = min(target_parallelism, n_points // MIN_BLOCK_ROWS)
        n_blocks = min(max(math.ceil(n_points / BLOCK_ROWS), min_blocks, 1), MAX_LEAVES)
        sample = np.zeros((len(self._axes), 1))
        if n_blocks > 1:
            fraction = min(
                min(n_blocks * _SAMPLE_ROWS_PER_BLOCK, MAX_SAMPLE_ROWS) / n_points, 1.0
            )
            sample = to_coordinate_array(
                points.select(*self._axes).sample(fraction=fraction, seed=0).toArrow(),
                self._axes,
            )
        sample_size = sample.shape[1]
        return build_tree(
            sample,
            math.ceil(1.4 * sample_size / n_blocks),
            np.ones(sample_size, dtype=np.int64),
        )[0]

    def _fit_boxes(self, tree: KdTree) -> np.ndarray:
        """Refit the tree to the exact bounding boxes of its leaves, and return the number of points per leaf."""
        min_cols, max_cols = (
            [f"{prefix}{i}" for i in range(len(self._axes))]
            for prefix in ("low", "high")
        )
        boxes = self.points.groupBy(BLOCK_COL).agg(
            F.count("*").alias("size"),
            F.sum(self._weight or F.lit(1)).alias("weight"),
            *(F.min(axis).alias(name) for axis, name in zip(self._axes, min_cols)),
            *(F.max(axis).alias(name) for axis, name in zip(self._axes, max_cols)),
        )
        boxes = boxes.toArrow()
        leaves = tree.leaves[boxes[BLOCK_COL].to_numpy()]
        tree.refit(
            leaves,
            to_coordinate_array(boxes, min_cols),
            to_coordinate_array(boxes, max_cols),
            boxes["weight"].to_numpy(),
        )
        return np.bincount(
            boxes[BLOCK_COL].to_numpy(), boxes["size"].to_numpy(), len(tree.leaves)
        )

    def _split_leaves(self, sizes: np.ndarray) -> np.ndarray:
        """Hash-partition oversized leaves into several blocks, and return the number of blocks per leaf."""
        blocks_per_leaf = np.maximum(np.ceil(sizes / (2 * BLOCK_ROWS)), 1).astype(
            np.int64
        )
        if blocks_per_leaf.max() > 1:
            split_plan = self._spark.createDataFrame(
                pa.table(
                    {
                        BLOCK_COL: np.arange(len(blocks_per_leaf)),
                        "_parts": blocks_per_leaf,
                    }
                )
            )
            block_id = F.col(BLOCK_COL) + F.pmod(
                F.xxhash64(*self._axes, *self._payload[:1]), "_parts"
            ) * len(blocks_per_leaf)
            salted_df = self.points.join(F.broadcast(split_plan), BLOCK_COL).withColumn(
                BLOCK_COL, block_id.cast("int")
            )
            self.points, self.n_blocks = salted_df.select(self.points.columns), len(
                blocks_per_leaf
            ) * int(blocks_per_leaf.max())
        return blocks_per_leaf

    def _route(
        self,
        shared: _BroadcastTree,
        choose_leaf: Callable[[KdTree, np.ndarray], np.ndarray],
    ) -> Column:
        if self.n_blocks == 1:
            return F.lit(0)

        def assign_block(*columns):
            leaves = choose_leaf(
                shared.value,
                np.array([column.to_numpy() for column in columns], dtype=np.float64),
            )
            return pa.array(np.searchsorted(shared.value.leaves, leaves), pa.int32())

        # A nullable join key would add a null check that evaluates the UDF twice, using two Python workers per task.
        return F.coalesce(
            F.arrow_udf(assign_block, IntegerType())(*self._axes), F.lit(0)
        )

    def _ask(
        self,
        queries: DataFrame,
        limit: Column | None,
        query_spec: _IndexQuery,
        name: str,
        reread: bool,
        report: Sequence[str | Column] = (),
    ) -> DataFrame:
        first_pass_df = self._ask_at_home(
            queries, F.lit(UNLIMITED) if limit is None else limit, query_spec
        )
        output_cols = list(report or dict.fromkeys([*queries.columns, name]))

        def finalize(df: DataFrame, result_sql: str) -> DataFrame:
            df = df.withColumn(name, F.expr(result_sql)).select(output_cols)
            return stage(df) if reread else df

        if self.n_blocks == 1:
            return finalize(first_pass_df, "_answer")

        # Most queries are resolved in their home block, so search state is staged only for the rest.
        is_pending = F.size("_visits") > 0
        search_state = F.struct(*first_pass_df.columns, "_query")
        first_pass_df = first_pass_df.withColumns(
            {"_query": F.monotonically_increasing_id(), name: F.col("_answer")}
        )
        first_pass_df = first_pass_df.select(
            F.when(~is_pending, F.struct(*output_cols)).alias("_done"),
            F.when(is_pending, search_state).alias("_open"),
        )
        first_pass_df, metrics = stage_with_metrics(
            first_pass_df, visits=F.sum(F.array_size("_open._visits"))
        )
        resolved_df, pending_df = (
            first_pass_df.filter(F.isnotnull(struct_col)).select(f"{struct_col}.*")
            for struct_col in ("_done", "_open")
        )
        if not metrics["visits"]:
            return resolved_df

        updates_df = self._ask_elsewhere(
            pending_df, metrics["visits"], query_spec
        ).filter(query_spec.is_news)
        merged_df = pending_df.join(
            updates_df.groupBy("_query").agg(F.expr(query_spec.gather).alias("_more")),
            "_query",
            "left",
        )
        return resolved_df.unionByName(
            finalize(merged_df, f"coalesce({query_spec.combine}, _answer)")
        )

    def _ask_at_home(
        self, queries: DataFrame, limit: Column, query_spec: _IndexQuery
    ) -> DataFrame:
        """Search each query's home block, adding its ``_answer``, the updated ``_bound`` and the blocks left to search."""
        axes = self._axes
        metric = self._metric
        broadcast_tree = self._tree
        is_self_join = queries is self.points
        query_df = (queries if is_self_join else self._with_group(queries)).withColumn(
            "_bound", limit
        )
        passthrough_cols = query_df.columns

        def search_chunk(
            chunk: pa.Table, search_fn: Callable, home_block: int
        ) -> pa.Table:
            query_coords = to_coordinate_array(chunk, axes)
            bound = chunk["_bound"].to_numpy().copy()
            tree = broadcast_tree.value
            result = search_fn(query_coords, bound)
            result, (query_idx, leaves) = query_spec.beyond(
                query_coords,
                bound,
                result,
                tree,
                tree.leaves[home_block % len(tree.leaves)],
            )
            query_idx, block_ids = broadcast_tree.visits(query_idx, leaves, home_block)
            routing_cols = {
                "_visits": build_list_array(query_idx, pa.array(block_ids), len(bound)),
                "_from": np.full(len(bound), home_block),
            }
            return build_result_table(
                chunk,
                passthrough_cols,
                {"_bound": bound, "_answer": result, **routing_cols},
            )

        def search_block(query_table: pa.Table, block: pa.Table) -> pa.Table:
            search_fn = query_spec.in_block(block, axes)
            home_block = block[BLOCK_COL][0].as_py()
            return pa.concat_tables(
                search_chunk(chunk, search_fn, home_block)
                for chunk in _iter_chunks(query_table)
            )

        schema = StructType(list(query_df.schema)).add(
            "_answer", query_spec.answer_type
        )
        schema.add("_visits", ArrayType(LongType())).add("_from", LongType())
        if is_self_join:
            blocks = group_into_tasks(query_df, F.col(BLOCK_COL), self.n_blocks)
            return blocks.applyInArrow(lambda block: search_block(block, block), schema)
        closest_block = self._route(
            broadcast_tree, lambda tree, points: tree.closest_leaf(points, metric)
        )
        cogrouped = self._meet(
            query_df,
            closest_block,
            staged_count(queries),
            self.points,
            query_spec.payload,
        )
        return cogrouped.applyInArrow(search_block, schema)

    def _ask_elsewhere(
        self, pending_df: DataFrame, n_visits: int, query_spec: _IndexQuery
    ) -> DataFrame:
        axes = self._axes

        def search_chunk(chunk: pa.Table, search_fn: Callable) -> pa.Table:
            result = search_fn(
                to_coordinate_array(chunk, axes), chunk["_bound"].to_numpy().copy()
            )
            return pa.table({"_query": chunk["_query"], "_answer": result})

        def search_block(query_table: pa.Table, block: pa.Table) -> pa.Table:
            search_fn = query_spec.in_block(block, axes)
            return pa.concat_tables(
                search_chunk(chunk, search_fn) for chunk in _iter_chunks(query_table)
            )

        visits = pending_df.select(
            "_query", *axes, "_bound", "_from", F.explode("_visits").alias("_visit")
        )
        schema = (
            StructType()
            .add("_query", LongType())
            .add("_answer", query_spec.answer_type)
        )
        return self.visit(visits, n_visits, query_spec.payload, search_block, schema)

    def _meet(
        self,
        query_df: DataFrame,
        block: Column,
        n_queries: int,
        points: DataFrame,
        columns: Sequence[str],
    ) -> PandasCogroupedOps:
        """Cogroup each block with its queries. Hot blocks are replicated across several tasks to mitigate skew."""
        points = points.select(*dict.fromkeys([BLOCK_COL, *self._axes, *columns]))
        task_id, n_tasks = F.col(BLOCK_COL), self.n_blocks
        replica_counts = (
            self._copies_needed(query_df, block)
            if n_queries > 4 * BLOCK_ROWS
            else np.ones(n_tasks, dtype=np.int64)
        )
        query_df = query_df.withColumn(BLOCK_COL, block)
        if replica_counts.max() > 1:
            replication_plan = {
                BLOCK_COL: np.arange(n_tasks),
                "_first": np.cumsum(replica_counts) - replica_counts,
                "_copies": replica_counts,
            }
            replication_plan = F.broadcast(
                self._spark.createDataFrame(pa.table(replication_plan))
            )
            query_df = deal(
                query_df.join(replication_plan, BLOCK_COL),
                "_copy",
                "_copies",
                int(replica_counts.max()),
            )
            points = points.join(replication_plan, BLOCK_COL).withColumn(
                "_copy", F.expr("explode(sequence(0, _copies - 1))")
            )
            task_id = F.expr("_first + _copy")
            n_tasks = int(replica_counts.sum())
        # Spark rejects a cogroup of DataFrames with shared column lineage; re-aliasing assigns new attribute ids.
        points = points.toDF(*points.columns)
        return group_into_tasks(query_df, task_id, n_tasks).cogroup(
            group_into_tasks(points, task_id, n_tasks)
        )

    def _copies_needed(self, query_df: DataFrame, block: Column) -> np.ndarray:
        fraction = min(_SAMPLE_ROWS_PER_BLOCK / BLOCK_ROWS, 1.0)
        sample_counts = (
            query_df.sample(fraction=fraction, seed=0)
            .select(block.alias(BLOCK_COL))
            .groupBy(BLOCK_COL)
            .count()
            .toArrow()
        )
        replica_counts = np.ones(self.n_blocks, dtype=np.int64)
        replica_counts[sample_counts[BLOCK_COL].to_numpy()] = np.ceil(
            sample_counts["count"].to_numpy() / fraction / (2 * BLOCK_ROWS)
        )
        return replica_counts
