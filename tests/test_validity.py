from pointshoal.operators import evaluation
from pointshoal.staging import stage
from tests.support import counted_work, collect_sorted


def test_compute_separations_does_not_write_second_copy_of_core_points(spark, tmp_path):
    """The input is a row of eight square clusters of 50 x 50 points, spaced 11 units apart."""
    columns = (
        "id",
        "id div 2500 + 1 AS cluster_id",
        "id div 2500 * 60D + id % 50 AS x",
        "id % 2500 div 50 * 1D AS y",
    )
    cores = stage(spark.range(20_000).selectExpr(*columns))
    with counted_work(spark, tmp_path / "log") as metrics:
        assert collect_sorted(evaluation._compute_separations(cores)) == [
            (cluster_id, 11) for cluster_id in range(1, 9)
        ]
    assert metrics["written"] < 2.5 * 20_000
