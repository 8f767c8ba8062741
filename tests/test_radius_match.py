import numpy as np

from pointshoal.operators.radius import radius_match
from tests import brute_force
from tests.support import counted_work, make_points_df, collect_sorted


def test_dense_region_is_matched_without_materializing_pairs(spark, tmp_path):
    lattice = np.random.default_rng(4).permutation(np.argwhere(np.ones((32, 32)))) / 128
    targets = np.vstack([lattice, lattice[:100]])

    def measure_task_memory(n_queries):
        """Check the matches and return task memory. Queries tie between up to four positions; the lowest id wins."""
        queries = np.resize(lattice, (n_queries, 2)) + 1 / 256
        queries_df = (
            make_points_df(spark, queries)
            .withColumnRenamed("point_id", "query_id")
            .coalesce(1)
        )
        with counted_work(spark, tmp_path / str(n_queries)) as metrics:
            matches = collect_sorted(
                radius_match(
                    queries_df,
                    make_points_df(spark, targets),
                    0.25,
                    query_id="query_id",
                )
            )
        sq_distances = enumerate(brute_force.squared_distances(queries, targets))
        assert matches == [
            (i, (row <= 0.0625).sum(), row.argmin(), np.sqrt(row.min()))
            for i, row in sq_distances
        ]
        return metrics["task_memory"]

    assert measure_task_memory(5_000) <= 1.25 * measure_task_memory(100)
