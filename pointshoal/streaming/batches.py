"""Helpers for processing a stream in micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pointshoal.staging import new_scratch_path, scratch_scope


class StreamJob(Protocol):
    """Incrementally updates a stored result, and resumes from its checkpoint when restarted with the same path."""

    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter:
        """Return the stream writer. The caller sets the trigger and starts the query."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""


def for_each_batch(
    stream_df: DataFrame,
    output_path: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn(batch_df, batch_id)`` and checkpoints to ``<output_path>/checkpoint``.

    After a failure, Spark replays the last batch with the same id, so ``batch_fn`` must be idempotent.
    Each batch is staged first, so ``batch_fn`` can read it repeatedly and use adaptive query execution.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            batch_fn(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .foreachBatch(process_batch)
    )


def filter_to_matching_days(
    stored_df: DataFrame, batch_df: DataFrame, day_col: str
) -> DataFrame:
    """Filter ``stored_df`` to the days in ``batch_df``. The days are collected to enable predicate pushdown."""
    return stored_df.filter(
        stored_df[day_col].isin(
            [day for day, in batch_df.select(day_col).distinct().collect()]
        )
    )


def run_available_now(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    """Process all available data, stop, and return the result. Use ``job.writer(stream_df).start()`` to keep running."""
    job.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
    return job.read()
