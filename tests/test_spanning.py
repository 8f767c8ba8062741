from pointshoal.operators.spanning import density_spanning_forest
from tests.support import counted_work, make_uniform_points


def test_spanning_forest_does_not_write_or_shuffle_rows_per_octant_or_candidate_edge(
    spark, tmp_path
):
    with counted_work(spark, tmp_path / "log") as metrics:
        assert (
            density_spanning_forest(make_uniform_points(spark, 20_000, 12), 0.5).count()
            == 19_999
        )
    assert metrics["written"] < 7 * 20_000 and metrics["shuffled"] < 9 * 20_000
