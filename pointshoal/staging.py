"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

Staging a table truncates its lineage, protects it from executor loss, and gives the optimizer its actual size.
Staged tables are stored in one directory per application, which is deleted when the application exits.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pointshoal.sources import filesystem

# Name of the row count metric observed on every staged table.
ROWS_WRITTEN = "rows_written"

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_staged_tables: WeakKeyDictionary[DataFrame, tuple[str, Observation]] = (
    WeakKeyDictionary()
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory if executors can access it."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir


def _get_application_dir(spark: SparkSession) -> str:
    root = get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_dirs:
        app_dir = f"{root.rstrip('/')}/pointshoal-{uuid.uuid4().hex}"
        fs, hadoop_path = filesystem.resolve_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[key] = app_dir
    return _application_dirs[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the enclosing scope or application exits."""
    return (
        f"{_scope_dir.get() or _get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def _use_staging_dir(folder: str | None) -> Iterator[None]:
    token = _scope_dir.set(folder)
    try:
        yield
    finally:
        _scope_dir.reset(token)


class StagingScope:
    def __init__(self):
        self._enclosing = _scope_dir.get()

    def outside(self) -> AbstractContextManager[None]:
        """Return a context manager that stages tables in the parent scope, so they outlive this one."""
        return _use_staging_dir(self._enclosing)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[StagingScope]:
    """Delete everything staged inside the block on exit. Results must be written elsewhere before then."""
    scope = StagingScope()
    scope_path = new_scratch_path(spark, "scope")
    try:
        with _use_staging_dir(scope_path):
            yield scope
    finally:
        _delete_scratch_path(spark, scope_path)


def _delete_scratch_path(spark: SparkSession, scratch: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, scratch)
    fs.delete(hadoop_path, True)


def _write(rows: DataFrame, path: str, aggregates: Mapping[str, Column]) -> DataFrame:
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in aggregates.items())
    rows.observe(observation, F.count("*").alias(ROWS_WRITTEN), *metrics).write.parquet(
        path
    )
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staged_tables[staged_df] = path, observation
    return staged_df


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows on shared storage and return a DataFrame that reads them back."""
    return _write(rows, new_scratch_path(rows.sparkSession, "stage"), {})


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the rows and evaluate global aggregates in the same pass."""
    staged_df = _write(rows, new_scratch_path(rows.sparkSession, "stage"), aggregates)
    return staged_df, _staged_tables[staged_df][1].get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage the rows and count them in the same pass."""
    staged_df = stage(rows)
    return staged_df, staged_count(staged_df)


def stage_scoped(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _write(compute(), path, {})


def staged_count(rows: DataFrame) -> int:
    """Return the row count, without triggering a Spark job if the DataFrame was returned by ``stage``."""
    return (
        _staged_tables[rows][1].get[ROWS_WRITTEN]
        if rows in _staged_tables
        else rows.count()
    )


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``stage``, which must not be read afterwards. Other DataFrames are ignored."""
    for df in dfs:
        if df in _staged_tables:
            _delete_scratch_path(df.sparkSession, _staged_tables.pop(df)[0])
