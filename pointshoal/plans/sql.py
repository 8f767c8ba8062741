"""SQL fragments for the ``*_SQL`` constants, the DuckDB reference implementations of the queries.

They favour clarity over scalability; the tests use them to compute the expected results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pointshoal.plans.settings import CELL_SIZE, EPS, MIN_POINTS
from pointshoal.sources.tables import FEATURES


def is_finite(*columns: str) -> str:
    return (
        "coalesce("
        + " AND ".join(f"isfinite({column})" for column in columns)
        + ", false)"
    )


def squared_distance(columns: Sequence[str] = ("x", "y")) -> str:
    """Build an expression for the squared Euclidean distance between rows ``a`` and ``b``."""
    return "(" + " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in columns) + ")"


def radius_join(
    left: str, right: str, radius: float | str = EPS, test: str | None = None
) -> str:
    """Build a FROM clause that joins rows ``a`` and ``b`` within the radius, or on the stricter predicate ``test``."""
    radius = f"({radius})::DOUBLE"
    cell_size = f"(2 * {radius})"
    left_cells = f"""
        SELECT *, floor(x / {cell_size}) + i AS gx, floor(y / {cell_size}) + j AS gy, {radius} AS radius
        FROM {left}, range(-1, 2) AS s(i), range(-1, 2) AS t(j) WHERE {is_finite("x", "y")}"""
    right_cells = f"SELECT *, floor(x / {cell_size}) AS gx, floor(y / {cell_size}) AS gy FROM {right} WHERE {is_finite('x', 'y')}"
    test = test or f"{squared_distance()} <= a.radius * a.radius"
    return f"({left_cells}) a JOIN ({right_cells}) b ON a.gx = b.gx AND a.gy = b.gy AND {test}"


def lowest_connected(vertices: str, edges: str) -> str:
    """Build a connected-components query returning ``vertex, root``, where ``root`` is the component's lowest vertex.

    ``edges`` must contain both directions. Each iteration propagates the minimum neighbouring root to every vertex
    and its current root, and applies pointer jumping.
    """
    candidate_roots = """
        SELECT unnest([a.vertex, a.root]) AS vertex, b.root AS offer
        FROM link JOIN recurring.spread a ON a.vertex = src JOIN recurring.spread b ON b.vertex = dst
        WHERE b.root < a.root
        UNION ALL
        SELECT a.vertex, b.root FROM recurring.spread a JOIN recurring.spread b ON b.vertex = a.root"""
    return f"""(
        WITH RECURSIVE link(src, dst) AS MATERIALIZED (FROM {edges}),
        spread(vertex, root) USING KEY (vertex) AS (
            SELECT vertex, vertex FROM {vertices} AS given(vertex)
            UNION ALL
            (SELECT vertex, offer
             FROM (SELECT vertex, min(offer) AS offer FROM ({candidate_roots}) GROUP BY vertex)
             JOIN recurring.spread USING (vertex)
             WHERE offer < root AND EXISTS (FROM spread)))
        FROM spread)"""


def dbscan_labels(
    relation: str = "points",
    eps: float | str = EPS,
    min_points: int | str = MIN_POINTS,
    *,
    key: str = "point_id",
    by: str = "0",
    test: str | None = None,
) -> str:
    """Build a DBSCAN query that adds ``n_neighbours, flag, cluster_id, anchor_id`` and a ``memberships`` list."""
    return f"""(
        WITH
        item AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY {key}) AS node, dense_rank() OVER (ORDER BY row({by})) AS grp
            FROM {relation}),
        near AS MATERIALIZED (
            SELECT a.node, b.node AS other FROM {radius_join("item", "item", eps, test)} AND a.grp = b.grp),
        degree AS MATERIALIZED (SELECT node, count(*) AS n FROM near GROUP BY node),
        dense AS MATERIALIZED (SELECT node FROM degree JOIN item USING (node) WHERE n >= {min_points}),
        core AS MATERIALIZED (
            SELECT vertex AS node, dense_rank() OVER (PARTITION BY grp ORDER BY root) AS number, ({key}) AS anchor
            FROM {lowest_connected("dense", "near")} JOIN item ON item.node = root),
        touched AS (
            SELECT near.node, list(DISTINCT number) AS numbers, min(anchor) AS anchor_id
            FROM near JOIN core ON core.node = near.other GROUP BY near.node)
        SELECT item.* EXCLUDE (node, grp), coalesce(n, 0) AS n_neighbours, anchor_id,
               coalesce(numbers, [0]) AS memberships, list_min(memberships) AS cluster_id,
               CASE WHEN n >= {min_points} THEN 'core' WHEN numbers IS NULL THEN 'noise' ELSE 'border' END AS flag
        FROM item LEFT JOIN degree USING (node) LEFT JOIN touched USING (node))"""


def nearest_distances(positions: str, columns: Sequence[str] = ("x", "y")) -> str:
    """Build a query returning ``grp, distance``: each row's nearest-neighbour distance within its ``grp``."""
    return f"""(
        WITH spot AS MATERIALIZED (SELECT *, row_number() OVER () AS place FROM {positions})
        SELECT a.grp, sqrt(min({squared_distance(columns)})) AS distance
        FROM spot a JOIN spot b ON a.place <> b.place AND a.grp IS NOT DISTINCT FROM b.grp
        GROUP BY a.grp, a.place)"""


def knee_points(distances: str) -> str:
    """Build a query for the knee point of the sorted non-zero ``distance`` values in each ``grp``."""
    return f"""(
        SELECT * FROM (
            SELECT grp, distance AS eps, row_number() OVER (curve ORDER BY distance) - 1 AS knee_index,
                   count(*) OVER curve AS curve_length,
                   min(distance) OVER curve AS min_distance, max(distance) OVER curve AS max_distance
            FROM {distances} WHERE distance > 0 WINDOW curve AS (PARTITION BY grp))
        QUALIFY row_number() OVER (
            PARTITION BY grp
            ORDER BY knee_index - eps * (curve_length - 1) / nullif(max_distance - min_distance, 0) DESC, knee_index
        ) = 1)"""


def parse_decimal(text: str) -> str:
    """Build an expression that parses the text as a finite decimal number, or returns null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number}) THEN {number} END"


FINITE_POINTS = f"(FROM points WHERE {is_finite('x', 'y')})"
POSITIONS = f"(SELECT min(point_id) AS point_id, x, y, count(*) AS n_points FROM {FINITE_POINTS} GROUP BY x, y)"
CELLS = f"""(
    SELECT floor(x / {CELL_SIZE})::BIGINT AS cx, floor(y / {CELL_SIZE})::BIGINT AS cy, count(*) AS n_points
    FROM {FINITE_POINTS} GROUP BY cx, cy)"""
CORES = f"(FROM {dbscan_labels()} WHERE flag = 'core')"
ARRIVALS = "(SELECT DISTINCT ON (arrival_id) * FROM new_points)"
COMPLETE_READINGS = f"(SELECT DISTINCT ON (reading_id) * FROM meter_readings WHERE {is_finite(*FEATURES)})"
LATEST_READINGS = """(
    FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC, reading_id DESC) = 1)"""
NOVEL_ARRIVALS = f"""(
    FROM {ARRIVALS}
    WHERE {is_finite("x", "y")} AND arrival_id NOT IN (SELECT a.arrival_id FROM {radius_join(ARRIVALS, CORES)}))"""
