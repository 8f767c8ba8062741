"""Test crash recovery by interrupting jobs at each write. All files and failures are synthetic."""

import shutil
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pointshoal import ClusterModel, cli
from pointshoal.jobs import cluster_files, exports
from pointshoal.jobs.point_table import merge_changes
from pointshoal.jobs.readings import cluster_readings
from pointshoal.operators.relational import create_literal_df
from pointshoal.sources import filesystem
from pointshoal.sources.publishing import DraftOutput, content_digest, publish
from pointshoal.sources.tables import FEATURE_SCHEMA
from tests.support import make_points_df, collect_sorted
from tests.test_file_jobs import (
    METER_EXPORT_LINES,
    MALFORMED_CSV_LINES,
    write_files,
    read_output_lines,
)
from tests.test_stored_results import make_changes_df

WRITE_OPERATIONS = {
    DraftOutput: ("add_table", "add_csv"),
    filesystem: ("write_text", "make_folder", "move", "mark_finished"),
}


@contextmanager
def killed_at(step):
    """Simulate a crash just before the write at zero-based index ``step``, with draft cleanup disabled."""
    write_counter = count()

    def inject_failure(write_fn):
        def wrapper(*args, **kwargs):
            if next(write_counter) == step:
                raise InterruptedError
            return write_fn(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, names in WRITE_OPERATIONS.items():
            for name in names:
                patch.setattr(target, name, inject_failure(getattr(target, name)))
        patch.setattr(DraftOutput, "discard", lambda draft: None)
        yield


def outputs_after_each_crash(base_dir, job):
    """Crash and rerun the job at each write in turn, using a new directory each time, and return the output paths."""
    outputs = []
    for step in count():
        output = base_dir / f"stop-{step}" / "out"
        try:
            with killed_at(step):
                job(output)
        except InterruptedError:
            assert not list(output.parent.rglob("_SUCCESS"))
            job(output)
            assert list(output.parent.rglob("_SUCCESS")) == [output / "_SUCCESS"]
            outputs.append(output)
        else:
            return outputs


def make_two_table_writer(spark, size=3):
    def write(draft):
        draft.add_csv(spark.range(size, numPartitions=2), header=False)
        draft.add_csv(spark.range(7, 9, numPartitions=2), "_side", header=False)

    return write


@pytest.fixture
def object_store(monkeypatch):
    monkeypatch.setattr(filesystem, "ATOMIC_SCHEMES", ())


@pytest.mark.parametrize("place", ["free path", "empty folder", "object store"])
def test_two_table_publish_recovers_from_crash_at_every_write(
    spark, tmp_path, request, place
):
    if place == "object store":
        request.getfixturevalue("object_store")

    def job(output):
        if place == "empty folder":
            output.mkdir(parents=True, exist_ok=True)
        publish(spark, str(output), make_two_table_writer(spark))

    outputs = outputs_after_each_crash(tmp_path, job)
    assert len(outputs) == (5 if place == "free path" else 9)
    for output in outputs:
        assert (read_output_lines(output), read_output_lines(output / "_side")) == (
            ["0", "1", "2"],
            ["7", "8"],
        )


def simulate_crash_after_commit(spark, base_dir):
    with killed_at(5), pytest.raises(InterruptedError):
        publish(spark, str(base_dir / "out"), make_two_table_writer(spark))
    return next(base_dir.glob("_draft-*")), base_dir / "out"


def test_publish_resumes_partially_copied_directory(spark, tmp_path, object_store):
    draft, output = simulate_crash_after_commit(spark, tmp_path)
    (output / "_side").mkdir()
    shutil.copy(next((draft / "_side").glob("part-*")), output / "_side")
    publish(spark, str(output), make_two_table_writer(spark))
    assert (read_output_lines(output), read_output_lines(output / "_side")) == (
        ["0", "1", "2"],
        ["7", "8"],
    )


def test_publish_does_not_resume_with_different_input_or_corrupt_draft(
    spark, tmp_path, object_store
):
    draft, output = simulate_crash_after_commit(spark, tmp_path)
    with pytest.raises(FileExistsError, match="unfinished result for other input"):
        publish(spark, str(output), make_two_table_writer(spark, size=4))
    next(draft.glob("part-*")).unlink()
    with pytest.raises(FileExistsError, match="cannot complete"):
        publish(spark, str(output), make_two_table_writer(spark))
    assert not (output / "_SUCCESS").exists()


def test_write_conflict_preserves_concurrent_result_and_discards_draft(spark, tmp_path):
    def write_after_concurrent_publish(draft):
        publish(spark, str(tmp_path / "out"), make_two_table_writer(spark, size=1))
        make_two_table_writer(spark)(draft)

    with pytest.raises(FileExistsError, match="finished result"):
        publish(spark, str(tmp_path / "out"), write_after_concurrent_publish)
    assert (list(tmp_path.iterdir()), read_output_lines(tmp_path / "out")) == (
        [tmp_path / "out"],
        ["0"],
    )


def test_commit_conflict_raises_and_rolls_back_draft(spark, tmp_path, monkeypatch):
    output = tmp_path / "out"

    def move_after_concurrent_publish(spark, source, target):
        monkeypatch.undo()
        publish(spark, target, make_two_table_writer(spark, size=1))
        (fs, source_path), (_, target_path) = (
            filesystem.resolve_path(spark, path) for path in (source, target)
        )
        assert fs.rename(source_path, target_path)

    monkeypatch.setattr(filesystem, "move", move_after_concurrent_publish)
    with pytest.raises(FileExistsError, match="another run"):
        publish(spark, str(output), make_two_table_writer(spark))
    assert (list(tmp_path.rglob("_draft-*")), read_output_lines(output)) == ([], ["0"])


def test_digest_ignores_row_order_but_reflects_duplicates_nulls_and_maps(spark):
    def compute_digest(*rows):
        df = create_literal_df(spark, "a int, b int, tags map<string, int>", rows)
        return df.agg(content_digest(df)).first()[0]

    row_a, row_b = (1, None, {"k": 1}), (2, 2, None)
    assert compute_digest(row_a, row_b) == compute_digest(row_b, row_a)
    datasets = [(), [row_a], [row_a] * 3, [(None, 1, {"k": 1})], [(1, None, {"k": 2})]]
    assert len({compute_digest(*dataset) for dataset in datasets}) == len(datasets)


@pytest.fixture
def point_files(tmp_path):
    return write_files(
        tmp_path / "in", a=["x,y", "5,5", "5,5", "9,9"], untidy=MALFORMED_CSV_LINES
    )


def cluster(source, output, eps="1"):
    return cli.main(["cluster", source, str(output), eps, "--min-points", "2"])


def assert_clustered(spark, output):
    assert read_output_lines(output) == ["5.0,5.0,1", "5.0,5.0,1", "9.0,9.0,0"]
    assert spark.read.csv(str(output)).count() == 3
    (rejected_row,) = spark.read.csv(
        cluster_files.rejected_path(str(output)), header=True
    ).collect()
    assert rejected_row.file_id.endswith("untidy.csv")


def test_cluster_command_recovers_from_crash_at_every_write(
    spark, tmp_path, point_files
):
    outputs = outputs_after_each_crash(
        tmp_path, lambda output: cluster(point_files, output)
    )
    assert len(outputs) == 5
    for output in outputs:
        assert_clustered(spark, output)


def test_cluster_command_leaves_no_partial_output_when_label_write_fails(
    spark, tmp_path, monkeypatch, point_files
):
    failing_expr = F.expr("if(x < 9, cluster_id, raise_error('stopped for the test'))")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped for the test"
    ):
        patch.setattr(
            cluster_files,
            "label_lines",
            lambda labels, _: labels.select("x", "y", failing_expr),
        )
        cluster(point_files, tmp_path / "out")
    assert list(tmp_path.iterdir()) == [Path(point_files)]
    assert cluster(point_files, tmp_path / "out") == 0
    assert_clustered(spark, tmp_path / "out")


def test_same_command_resumes_committed_run_without_reclustering(
    spark, tmp_path, monkeypatch, point_files
):
    with killed_at(4), pytest.raises(InterruptedError):
        cluster(point_files, tmp_path / "out")
    monkeypatch.delattr(cluster_files, "dbscan")
    assert cluster(point_files, tmp_path / "out", eps="2") == cli.EXIT_FAILURE
    assert cluster(point_files, tmp_path / "out") == 0
    assert_clustered(spark, tmp_path / "out")


def test_prepare_command_recovers_from_crash_at_every_write(spark, tmp_path):
    source = write_files(tmp_path / "in", meter=METER_EXPORT_LINES)
    outputs = outputs_after_each_crash(
        tmp_path, lambda output: cli.main(["prepare", source, str(output)])
    )
    assert [
        len(read_output_lines(output / subdir))
        for output in outputs
        for subdir in ("tuning", "clustering")
    ] == [3, 4] * 5


def test_merge_changes_recovers_from_crash_at_every_write(spark, tmp_path):
    points = make_points_df(spark, [(0, 0)])
    changes = make_changes_df(spark, (5, "upsert", 1, 2), (0, "touch", 9, 9))
    outputs = outputs_after_each_crash(
        tmp_path, lambda output: merge_changes(points, changes, str(output))
    )
    tables = (
        spark.read.parquet(str(output / subdir))
        for output in outputs
        for subdir in ("points", "rejected_changes")
    )
    assert [collect_sorted(table, "point_id") for table in tables] == [
        [(0,), (5,)],
        [(0,)],
    ] * 5


def test_converted_exports_are_reused_only_for_the_same_files(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "in", meter=METER_EXPORT_LINES)
    output = str(tmp_path / "out")
    converted = collect_sorted(exports.convert_exports(spark, source, output))
    monkeypatch.delattr(exports, "parse_meter_exports")
    assert collect_sorted(exports.convert_exports(spark, source, output)) == converted
    (tmp_path / "in" / "later.csv").write_text("\n".join(METER_EXPORT_LINES))
    with pytest.raises(FileExistsError, match="other input"):
        exports.convert_exports(spark, source, output)


def test_cluster_readings_rejects_stage_outputs_from_different_input(spark, tmp_path):
    readings = create_literal_df(
        spark,
        f"reading_id long, {FEATURE_SCHEMA}",
        [(n, n, *[0] * 6) for n in range(3)],
    )
    cluster_readings(readings, str(tmp_path), eps=1)
    with pytest.raises(FileExistsError, match="other input"):
        cluster_readings(readings.filter("reading_id > 0"), str(tmp_path), eps=1)


def test_model_loads_only_after_save_completes(spark, tmp_path):
    model = ClusterModel(
        make_points_df(spark, [(0, 0)]).toDF("cluster_id", "x", "y"), 0.5, 3
    )
    path = f"{tmp_path}/model"
    with killed_at(4), pytest.raises(InterruptedError):
        model.save(path)
    with pytest.raises(FileNotFoundError):
        ClusterModel.load(spark, path)
    model.save(path)
    loaded = ClusterModel.load(spark, path)
    assert (collect_sorted(loaded.cores), loaded.eps, loaded.min_points) == (
        [(0, 0, 0)],
        0.5,
        3,
    )
