from contextlib import nullcontext
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshoal import staging
from pointshoal.jobs import cluster_store
from pointshoal.jobs.cluster_store import ClusterStore
from pointshoal.jobs.point_table import merge_changes
from pointshoal.operators.relational import create_literal_df
from pointshoal.sources import delta_table, filesystem
from pointshoal.sources.delta_table import DeltaTable
from pointshoal.sources.partitioned_table import PartitionedTable
from pointshoal.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import NAN, counted_work, make_points_df, collect_sorted


def make_changes_df(spark, *changes):
    rows = [
        (change_id, *change, datetime(2024, 3, 25))
        for change_id, change in enumerate(changes)
    ]
    return create_literal_df(spark, SCHEMAS["point_changes"], rows)


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with staging.scratch_scope(spark):
        part_file = Path(
            staging.stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert part_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert part_file.exists()
    assert not part_file.exists()


def test_release_deletes_only_staged_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    staged_df = staging.stage(spark.range(3))
    part_files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (external_df, staged_df)
    ]
    staging.release(external_df, staged_df, staged_df)
    assert [part_file.exists() for part_file in part_files] == [True, False]


def test_non_local_master_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w"}
            )
        )


def test_partition_replace_is_idempotent_after_failure_before_commit(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "total long, day int", "day"
    )
    table.replace(0, lambda: create_literal_df(spark, table.schema, [(10, 1), (20, 2)]))

    def increment_total():
        return table.read().filter("day = 1").withColumn("total", F.col("total") + 1)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "mark_finished", raise_interrupted)
        table.replace(1, increment_total)
    snapshot_df = table.read()
    for _ in range(2):
        table.replace(1, increment_total)
        assert collect_sorted(table.read()) == [(11, 1), (20, 2)]
    assert collect_sorted(snapshot_df) == [(10, 1), (20, 2)]


def test_appended_batches_upsert_by_key_and_are_eventually_compacted(spark, tmp_path):
    table = DeltaTable(spark, str(tmp_path), "key long, value long", ["key"], "value")

    def append(batch_id, *rows):
        table.append(
            batch_id, lambda: create_literal_df(spark, table.schema, rows).coalesce(1)
        )

    append(0, (1, 10), (1, 11), (2, 20), (3, 30))
    append(1, (1, 12), (2, None))
    append(1, (3, 99))
    (tmp_path / "000000002.2").mkdir()
    assert collect_sorted(table.read()) == [(1, 12), (3, 30)]
    append(2, (2, 21))
    append(3, (3, None))
    assert [path.suffix for path in sorted(tmp_path.iterdir())] == [
        ".0",
        ".1",
        ".2",
        ".2",
        "._merged",
        ".3",
    ]
    assert collect_sorted(table.read()) == [(1, 12), (2, 21)]
    assert collect_sorted(table.read(before=3)) == [(1, 12), (2, 21), (3, 30)]


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delta_table, "MAX_DELTAS", 3)
    table = DeltaTable(spark, str(tmp_path), "key long, value long", ["key"], "value")
    table.append(
        "load", lambda: spark.range(50_000).selectExpr("id AS key", "id AS value")
    )
    expected = {key: key for key in range(6)}
    for batch_id in range(12):
        expected[batch_id % 5] = None if batch_id % 4 == 0 else -batch_id
        table.append(
            batch_id,
            lambda: create_literal_df(
                spark, table.schema, [(batch_id % 5, expected[batch_id % 5])]
            ),
        )
        assert dict(collect_sorted(table.read().filter("key < 6"))) == {
            k: v for k, v in expected.items() if v is not None
        }
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4
    assert spark.read.parquet(f"{tmp_path}/*").count() < 50_050


def test_merge_changes_is_idempotent(spark, tmp_path):
    changes = make_changes_df(
        spark, (0, "delete", None, None), (5, "upsert", 1, NAN), (1, "touch", 9, 9)
    )
    merged_df = merge_changes(
        make_points_df(spark, [(0, 0), (1, 1)]), changes, str(tmp_path / "once")
    )
    assert collect_sorted(merged_df) == [(1, 1, 1, None), (5, 1, None, 1)]
    assert collect_sorted(
        merge_changes(merged_df, changes, str(tmp_path / "twice"))
    ) == collect_sorted(merged_df)
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "once" / "rejected_changes")), "change_kind"
    ) == [("touch",)]


def test_apply_changes_splits_and_removes_clusters_idempotently(spark, tmp_path):
    store = ClusterStore(spark, str(tmp_path), eps=1, min_points=2)
    store.update(
        "load",
        make_points_df(
            spark, [*((x, 0) for x in range(30, 35)), (900, 0), (901, 0), (None, 0)]
        ),
    )
    changes = make_changes_df(
        spark,
        (2, "delete", 0, 0),
        (5, "delete", 0, 0),
        (6, "upsert", NAN, 0),
        (7, "upsert", 35, 0),
    )
    expected = [
        (0, 0, "core", "load"),
        (1, 0, "core", "load"),
        (3, 3, "core", "first"),
        (4, 3, "core", "first"),
        (6, None, "noise", "first"),
        (7, 3, "core", "first"),
    ]
    for batch_id in ("first", "again"):
        store.apply_changes(batch_id, changes)
        assert collect_sorted(store.labels()) == expected
    with pytest.raises(ValueError, match="was built with"):
        ClusterStore(spark, str(tmp_path), eps=2, min_points=2)


def test_incremental_update_writes_only_affected_blocks_and_changed_labels(
    spark, tmp_path
):
    store = ClusterStore(spark, str(tmp_path), eps=1, min_points=3)
    positions = np.array(
        [*((x, 0) for x in range(400)), *((x, 500) for x in range(400))], dtype=float
    )
    store.update("load", make_points_df(spark, positions))

    def move_point(batch_id, point_id, position):
        positions[point_id] = position
        store.update(batch_id, make_points_df(spark, [position], first_id=point_id))
        labels = brute_force.dbscan(brute_force.squared_distances(positions) <= 1, 3)
        expected = [
            (i, labels.index((cluster, "core")) if cluster else None, flag)
            for i, (cluster, flag) in enumerate(labels)
        ]
        assert collect_sorted(store.labels().drop("changed_in")) == expected
        return [
            spark.read.parquet(f"{tmp_path}/{table}/*.{batch_id}").count()
            for table in ("blocks", "labels")
        ]

    assert move_point("shorten", 399, (399, 9)) == [pytest.approx(50, abs=25), 2]
    assert move_point("split", 100, (100, 9)) == [pytest.approx(70, abs=25), 300]
    assert move_point("fuse", 100, (100, 0)) == [pytest.approx(70, abs=25), 300]


def test_update_cost_does_not_grow_with_store_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delta_table, "PAGE_ROWS", 100)

    def measure_cluster_split(n_lines):
        """Return metrics for splitting a cluster. Each is a 100-point line across three blocks, with hashed point ids."""
        lines = spark.range(100 * n_lines).selectExpr(
            "xxhash64(id) point_id", "id % 100 * 1D x", "id div 100 * 64D y"
        )
        store = ClusterStore(spark, f"{tmp_path}/{n_lines}", eps=1, min_points=3)
        store.update("load", lines)
        moved = staging.stage(
            lines.filter("x = 50 AND y = 640").withColumn("y", F.lit(650.0))
        )
        with counted_work(spark, tmp_path / f"log{n_lines}") as metrics:
            store.update("split", moved)
        assert (
            store.labels().agg(F.count_distinct("anchor_id")).first()[0] == n_lines + 1
        )
        return metrics

    small = measure_cluster_split(1_000)
    large = measure_cluster_split(10_000)
    assert (
        large["read"] <= 1.25 * small["read"] < 100_000
        and large["shuffled"] <= 1.25 * small["shuffled"]
    )


def test_random_updates_across_block_corners_recover_from_write_failure_in_each_table(
    spark, tmp_path, monkeypatch
):
    store = ClusterStore(spark, str(tmp_path), eps=1, min_points=3)
    rng = np.random.default_rng(3)
    positions, original_write = (
        dict(enumerate(rng.uniform(23, 41, (420, 2)).tolist())),
        DeltaTable._write,
    )
    store.update("load", make_points_df(spark, positions.values()))

    for failing_table in ("blocks", "links", "extents", "labels", "nowhere"):
        changed_ids = rng.permutation(460)[:70].tolist()
        moved, deleted_ids = (
            dict(zip(changed_ids[:40], rng.uniform(23, 41, (40, 2)).tolist())),
            changed_ids[40:],
        )
        positions = {
            point_id: xy
            for point_id, xy in sorted((positions | moved).items())
            if point_id not in deleted_ids
        }

        def write_or_fail(table, batch_id, df):
            if batch_id == failing_table == Path(table.path).name:
                raise InterruptedError
            original_write(table, batch_id, df)

        monkeypatch.setattr(DeltaTable, "_write", write_or_fail)
        upserts = create_literal_df(
            spark,
            "point_id long, x double, y double",
            [(i, *xy) for i, xy in moved.items()],
        )
        with (
            nullcontext()
            if failing_table == "nowhere"
            else pytest.raises(InterruptedError)
        ):
            store.update(
                failing_table,
                upserts,
                create_literal_df(spark, "point_id long", zip(deleted_ids)),
            )

    ids = list(positions)
    labels = brute_force.dbscan(
        brute_force.squared_distances(np.array([*positions.values()])) <= 1, 3
    )
    expected = [
        (i, ids[labels.index((cluster, "core"))] if cluster else None, flag)
        for i, (cluster, flag) in zip(ids, labels)
    ]
    assert collect_sorted(store.labels().drop("changed_in")) == expected


def test_large_batch_rebuild_matches_incremental_update_at_lower_cost_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    positions = np.random.default_rng(7).uniform(0, 70, (6_000, 2)).tolist()
    original_write = DeltaTable._write
    upserts = make_points_df(spark, [(NAN, 0), *positions[3_000:]], first_id=2_900)
    deletes = create_literal_df(spark, "point_id long", zip(range(50)))

    def write_or_fail(table, batch_id, df):
        if Path(table.path).name == "labels":
            raise InterruptedError
        original_write(table, batch_id, df)

    def run_batches(store_name):
        store = ClusterStore(spark, f"{tmp_path}/{store_name}", eps=1, min_points=3)
        store.update("load", make_points_df(spark, positions[:3_000]))
        initial_labels = collect_sorted(store.labels())
        with counted_work(spark, tmp_path / f"{store_name}-log") as metrics:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(DeltaTable, "_write", write_or_fail)
                store.update("large", upserts, deletes)
            assert collect_sorted(store.labels()) == initial_labels
            store.update("large", upserts, deletes)
        store.update(
            "small",
            make_points_df(spark, [(32, 32), (32.5, 32), (31.5, 32)], first_id=60),
        )
        return (
            collect_sorted(store.labels()),
            metrics["read"] + metrics["shuffled"] + metrics["written"],
        )

    rebuilt, rebuild_rows = run_batches("rebuilt")
    monkeypatch.setattr(cluster_store, "REBUILD_SHARE", float("inf"))
    updated, update_rows = run_batches("updated")
    assert rebuilt == updated and {row[3] for row in rebuilt} == {
        "load",
        "large",
        "small",
    }
    assert rebuild_rows < update_rows
