"""Near-duplicate detection for embeddings using an exact, pivot-based metric range join.

On unit vectors, a cosine of at least ``t`` is a distance of at most ``r = sqrt(2 - 2t)``. Each vector's home cell
is the Voronoi cell of its nearest pivot. If two vectors in different cells are within ``r``, one of them is within
``r / 2`` of the hyperplane between their pivots, so it is enough to replicate each vector to the cells whose
hyperplane is that close. A vector is a "host" in its home cell and a "visitor" in the cells it is replicated to.

Vectors within ``r / 2`` of a pivot all link to each other by the triangle inequality. They form a separate cell,
the pivot's ball, whose internal links are counted without any comparisons. A large cluster of near-duplicates is
sure to contain a pivot, so it takes linear time. Cells are split into blocks, so task size is bounded.

Only a bounded number of pivots is broadcast, so on a large input a cell spans many blocks, which must be compared
pairwise. Such a cell is split recursively using local pivots, which are shuffled with its vectors, for as long as
that reduces replication. Its visitors then go to every child cell that could hold a vector within ``r`` of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.sampling import lot
from pointshoal.kernels.arrays import expand_ranges, build_list_array
from pointshoal.llm.batches import as_matrix
from pointshoal.llm.links import (
    clique_link_stats,
    compare_blocks,
    deduplicate_by_digest,
    with_duplicate_classes,
)
from pointshoal.llm.text import fingerprint, named
from pointshoal.operators.relational import repartition_for_fanout, union_all
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, scratch_scope, stage

# Floating-point tolerance, applied to every bound in the direction that causes more comparisons.
_TOLERANCE = 1e-6
# Number of vectors per matrix multiplication with the pivots or with a block.
_CHUNK_ROWS = 512
# A cell is split if its blocks would need more than _MAX_REPLICATION copies per member, using up to CELL_PIVOTS pivots.
_MAX_REPLICATION = 3
CELL_PIVOTS = 4096
# Per local pivot: the number of candidate vectors sampled, and the number of vectors that each task routes.
_DRAWN_PER_PIVOT, _ROUTED_PER_PIVOT = 8, 16

_ROUTE_SCHEMA = "struct<home: int, visits: array<int>>"
# ``reach`` lists the cells that a host also visits and in which its links with their vectors are counted.
# Those vectors may also visit the host's cell. To avoid double counting, such a pair is skipped there if the
# visitor's own cell, ``yields_to``, is in the host's ``reach``.
_MEMBER_COLUMNS = [
    "node",
    "copies",
    "vector",
    "draw",
    "cell",
    "at_home",
    "reach",
    "yields_to",
]


def _unit(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows, scaling by a power of two first so that squaring cannot overflow or underflow."""
    matrix = matrix.astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_and_normalize(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Zero-pad variable-length vectors to at least ``min_width`` columns and L2-normalize them."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return _unit(matrix)


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _select_pivots(sample: np.ndarray, n_pivots: int, radius: float) -> np.ndarray:
    """Greedily select up to ``n_pivots`` unit vectors, in input order, far enough apart that their balls cannot link."""
    pivots = np.empty_like(sample[:n_pivots])
    n_selected = 0
    for vector in sample:
        if (
            n_selected < n_pivots
            and (
                _cosine_to_euclidean(pivots[:n_selected] @ vector)
                > 2 * radius + _TOLERANCE
            ).all()
        ):
            pivots[n_selected] = vector
            n_selected += 1
    return pivots[:n_selected]


def _route(
    vectors: pa.ListArray,
    pivots: np.ndarray,
    radius: float,
    is_host: np.ndarray = np.True_,
) -> pa.StructArray:
    """Return each vector's ``home`` cell and the cells it ``visits``. ``home`` is null where ``is_host`` is false.

    Cell ``p`` belongs to pivot ``p``, and its ball has the negative index ``p - len(pivots)``.
    """
    (n_pivots, width), row_idx = pivots.shape, np.arange(len(vectors))
    cosine = _pad_and_normalize(vectors, width)[:, :width] @ pivots.T
    is_host = np.broadcast_to(is_host, len(row_idx))
    home = cosine.argmax(axis=1)
    max_cosine = cosine[row_idx, home]
    margin = np.where(is_host, radius / 2, radius) + _TOLERANCE
    in_ball = is_host & (_cosine_to_euclidean(max_cosine) <= radius / 2 - _TOLERANCE)
    near_plane = max_cosine[:, None] - cosine <= margin[:, None] * _cosine_to_euclidean(
        pivots[home] @ pivots.T
    )
    near_plane[row_idx, home] = ~is_host
    near_ball = _cosine_to_euclidean(cosine) <= 1.5 * radius + _TOLERANCE
    visitor_idx, cell_idx = np.nonzero(
        np.hstack([near_ball, near_plane]) & ~in_ball[:, None]
    )
    home_cells = pa.array(home - n_pivots * in_ball, pa.int32(), mask=~is_host)
    visits = build_list_array(
        visitor_idx, pa.array(cell_idx - n_pivots, pa.int32()), len(row_idx)
    )
    return pa.StructArray.from_arrays([home_cells, visits], ["home", "visits"])


def _route_in_chunks(
    vectors: pa.Array, pivots: np.ndarray, radius: float, is_host: np.ndarray
) -> pa.StructArray:
    chunks = (
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, len(vectors), _CHUNK_ROWS)
    )
    return pa.concat_arrays(
        [_route(vectors[chunk], pivots, radius, is_host[chunk]) for chunk in chunks]
    )


def _route_by_global_pivots(
    items: DataFrame, n_items: int, n_pivots: int, radius: float
) -> DataFrame:
    """Add a ``route`` to every item. Each vector length has its own root cell, so different lengths are never compared."""
    sampled = items.withColumn("draw", lot("digest")).filter(
        F.col("draw") * n_items <= 2 * n_pivots + 50
    )
    candidates = _pad_and_normalize(
        sampled.orderBy("draw")
        .limit(n_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    broadcast_pivots = items.sparkSession.sparkContext.broadcast(
        _select_pivots(candidates, n_pivots, radius)
    )

    @F.arrow_udf(_ROUTE_SCHEMA)
    def route(vectors: pa.Array) -> pa.Array:
        return _route_in_chunks(
            vectors, broadcast_pivots.value, radius, np.ones(len(vectors), dtype=bool)
        )

    initial_exprs = (
        "bigint(size(vector))",
        "true",
        "cast(array() AS array<bigint>)",
        "bigint(NULL)",
    )
    members = items.selectExpr(
        "node", "copies", "vector", "digest.low", *initial_exprs
    ).toDF(*_MEMBER_COLUMNS)
    return members.withColumn("route", route("vector"))


def _by_own_pivots(members: DataFrame, radius: float, block_rows: int) -> DataFrame:
    """Add a ``route`` to the members of large cells using each cell's local pivots. Requires ``n_members``.

    Visitors are sampled as pivots too. A cluster of only visitors then gets a child cell with no hosts, which is dropped.
    """

    def select_cell_pivots(sample: pa.Table) -> pa.Table:
        vectors = _pad_and_normalize(sample.sort_by("draw")["vector"].combine_chunks())
        pivots = _select_pivots(vectors, sample["n_pivots"][0].as_py(), radius)
        return sample.select(["cell", "n_parts"])[:1].append_column(
            "pivots", pa.array([pivots.tobytes()])
        )

    def route(rows: pa.Table, cell_pivots: pa.Table) -> pa.Table:
        vectors = rows["vector"].combine_chunks()
        pivots = np.frombuffer(cell_pivots["pivots"][0].as_py()).reshape(
            -1, len(vectors[0])
        )
        routes = _route_in_chunks(vectors, pivots, radius, rows["at_home"].to_numpy())
        return rows.select(_MEMBER_COLUMNS).append_column("route", routes)

    members = members.withColumn(
        "n_pivots",
        F.least(F.ceil(F.col("n_members") * 4 / block_rows), F.lit(CELL_PIVOTS)),
    )
    part_rows = F.greatest(F.col("n_pivots") * _ROUTED_PER_PIVOT, F.lit(_CHUNK_ROWS))
    members = members.withColumn("n_parts", F.ceil(F.col("n_members") / part_rows))
    sample = members.filter(
        lot("draw", "cell") * F.col("n_members")
        <= F.col("n_pivots") * _DRAWN_PER_PIVOT + 50
    )
    cell_pivots = stage(
        sample.groupBy("cell").applyInArrow(
            select_cell_pivots, "cell long, n_parts long, pivots binary"
        )
    )

    salted_members = members.select(
        *_MEMBER_COLUMNS, F.pmod("draw", "n_parts").alias("part")
    )
    replicated_pivots = cell_pivots.selectExpr(
        "cell", "explode(sequence(0, n_parts - 1)) AS part", "pivots"
    )
    salted_members, replicated_pivots = (
        repartition_for_fanout(df, "cell", "part").groupBy("cell", "part")
        for df in (salted_members, replicated_pivots)
    )
    schema = (
        members.select(_MEMBER_COLUMNS)
        .withColumn("route", F.lit(None).cast(_ROUTE_SCHEMA))
        .schema
    )
    return salted_members.cogroup(replicated_pivots).applyInArrow(route, schema)


def _explode_to_child_cells(routed: DataFrame) -> DataFrame:
    """Return one row per member and child cell on its route, keeping the previous cell as ``parent``."""
    routed = routed.withColumnRenamed("cell", "parent")
    home = F.col("route.home")
    child_idx = F.col("number")
    exploded = routed.withColumn(
        "number", F.explode(F.array_compact(F.array_prepend("route.visits", home)))
    )
    higher_cells = F.transform(
        F.filter("route.visits", lambda idx: idx > home),
        lambda idx: F.xxhash64("parent", idx),
    )
    return exploded.select(
        *("node", "copies", "vector", "draw", "parent"),
        F.xxhash64("parent", child_idx).alias("cell"),
        (child_idx < 0).alias("in_ball"),
        child_idx.eqNullSafe(home).alias("at_home"),
        F.when(child_idx == home, F.concat("reach", higher_cells)).alias("reach"),
        F.when(home > child_idx, F.xxhash64("parent", home))
        .otherwise(F.col("yields_to"))
        .alias("yields_to"),
    )


def _compute_cell_sizes(members: DataFrame, block_rows: int) -> DataFrame:
    """Return ``n_members``, block counts and ``cost`` (rows after replication) for each cell that has hosts."""
    cells = members.groupBy("parent", "cell", "in_ball")
    cells = cells.agg(
        F.count("*").alias("n_members"), F.count_if("at_home").alias("n_hosts")
    ).filter("n_hosts > 0")
    n_hosts = F.col("n_hosts")
    n_visitors = F.col("n_members") - F.col("n_hosts")
    home_blocks, visiting_blocks = (
        F.ceil(count / block_rows).cast("int") for count in (n_hosts, n_visitors)
    )
    cost = (
        n_hosts * (F.when(F.col("in_ball"), 0).otherwise(home_blocks) + visiting_blocks)
        + n_visitors * home_blocks
    )
    return cells.withColumns(
        {"home_blocks": home_blocks, "visiting_blocks": visiting_blocks, "cost": cost}
    )


def _iter_leaf_cells(
    routed: DataFrame, radius: float, block_rows: int
) -> Iterator[DataFrame]:
    """Yield the members and sizes of the cells that are not split further, one level at a time."""
    is_large = f"NOT is_ball AND cost > {_MAX_REPLICATION} * n_members"
    while True:
        members = _explode_to_child_cells(routed)
        sizes = (
            _compute_cell_sizes(members, block_rows)
            .drop("parent")
            .withColumnRenamed("in_ball", "is_ball")
        )
        sizes = Lookup(sizes, ["cell"], n_large=F.count_if(F.expr(is_large)))
        if not sizes.seen["n_large"]:
            yield sizes.join(members)
            return
        routed = stage(
            _by_own_pivots(sizes.where(is_large).join(members), radius, block_rows)
        )
        child_sizes = _compute_cell_sizes(
            _explode_to_child_cells(routed), block_rows
        ).groupBy(F.col("parent").alias("cell"))
        costs = child_sizes.agg(F.sum("cost").alias("cost_if_split")).join(
            sizes.table, "cell"
        )
        cells_to_split = Lookup(
            costs.filter("cost_if_split + n_members < cost").select("cell"), ["cell"]
        )
        yield sizes.join(cells_to_split.join(members, "left_anti"), keys=members)
        routed = cells_to_split.join(routed, "left_semi")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a block and its partner blocks. Hosts fill a cell's first blocks, and visitors the rest."""
    is_host = F.col("at_home")
    home_blocks = F.col("home_blocks")
    visiting_blocks = F.col("visiting_blocks")
    block = F.when(is_host, F.pmod("draw", home_blocks)).otherwise(
        home_blocks + F.pmod("draw", visiting_blocks)
    )
    first_partner = F.when(is_host & F.col("in_ball"), home_blocks).otherwise(0)
    last_partner = (
        F.when(is_host, home_blocks + visiting_blocks).otherwise(home_blocks) - 1
    )
    return members.filter(first_partner <= last_partner).select(
        *("node", "copies", "vector", "cell", "reach", "yields_to"),
        block.cast("int").alias("block"),
        F.sequence(first_partner, last_partner).alias("partners"),
    )


def _cosine_links(
    hosts: pa.RecordBatch, others: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return the link matrix of two blocks. Uses float32, rechecking pairs close to the threshold in float64."""
    left = _unit(as_matrix(hosts["vector"]))
    right = _unit(as_matrix(others["vector"]))
    left_f32 = left.astype(np.float32)
    right_f32 = right.astype(np.float32).T
    error_bound = (left.shape[1] + 4) * float(np.finfo(np.float32).eps)
    linked = np.zeros((len(left), len(right)), dtype=bool)
    for start in range(0, len(left), _CHUNK_ROWS):
        approx_cosine = left_f32[start : start + _CHUNK_ROWS] @ right_f32
        for row in np.flatnonzero(approx_cosine.max(axis=1) >= threshold - error_bound):
            linked[start + row] = approx_cosine[row] >= threshold
            borderline = np.flatnonzero(
                np.abs(approx_cosine[row] - threshold) <= error_bound
            )
            linked[start + row, borderline] = (
                right[borderline] * left[start + row]
            ).sum(axis=1) >= threshold

    # Two vectors replicated to each other's cells are compared in both. Count the link only in the higher-numbered cell.
    if others["yields_to"].null_count < len(right):
        for row in np.flatnonzero(linked.any(axis=1)):
            linked[row] &= ~pc.is_in(
                others["yields_to"], hosts["reach"][row].values
            ).to_numpy(zero_copy_only=False)
    return linked


def embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    block_rows: int = 4096,
    max_pivots: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all pairs with cosine >= ``threshold`` and return ``<id_col>, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the lowest id in the connected component,
    and ``kept`` marks the rows with that id. The result is exact for any ``block_rows`` (vectors per block) and
    ``max_pivots`` (maximum number of vectors collected and broadcast). How much work the pivots save depends on
    the data: they save little if it is uniformly distributed in a high-dimensional space.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different lengths never link. Equal vectors link, so duplicate rows do too; rows that tie on the lowest id are
    all kept. Null ids sort last. Other columns are not read, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1 or min(block_rows, max_pivots) < 1:
        raise ValueError(
            "threshold must lie between -1 and 1, and block_rows and max_pivots be at least 1"
        )
    vector = named(vector_col)
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    rows = vectors.select(
        named(id_col).alias("id"),
        vector.alias("vector"),
        F.when(is_valid, fingerprint(vector)).alias("digest"),
    )
    items, n_items = deduplicate_by_digest(
        rows.dropna(subset="digest"), F.first("vector").alias("vector")
    )

    radius = math.sqrt(2 - 2 * threshold)
    n_pivots = min(2 * n_items // block_rows + 1, max_pivots)
    with scratch_scope(vectors.sparkSession) as scope:
        routed = stage(_route_by_global_pivots(items, n_items, n_pivots, radius))
        members = union_all(_iter_leaf_cells(routed, radius, block_rows))
        block_links = compare_blocks(
            _assign_blocks(members), partial(_cosine_links, threshold=threshold)
        )
        ball_links = clique_link_stats(
            members.filter("at_home AND in_ball").select("node", "copies", "cell")
        )
        with scope.outside():
            classes = with_duplicate_classes(
                rows.drop("vector"), items, block_links.unionByName(ball_links)
            )
    release(items)
    return classes.select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )
