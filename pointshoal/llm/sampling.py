"""Sample a large table without reading all of its data."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _source_file_column(df: DataFrame) -> Column | None:
    """Return a column with each row's source file path, or None if file metadata is unavailable."""
    try:
        file_path = df.metadataColumn("_metadata")["file_path"]
        df.select(file_path)
    except AnalysisException:
        return None
    return file_path


def sample_by_files(df: DataFrame, n_rows: int, n_files: int = 64) -> DataFrame:
    """Return a deterministic sample of about ``n_rows`` rows from up to ``n_files`` source files.

    Files are selected by a hash of their paths; the rest are read only to count rows. Falls back to sampling the whole
    table if ``df`` is not read directly from files or the selected files have too few rows. Empty input produces
    empty output.
    """
    if (file_path := _source_file_column(df)) is not None:
        file_counts_df = df.select(file_path.alias("path")).groupBy("path").count()
        selected_files = dict(
            file_counts_df.orderBy(F.xxhash64("path")).limit(n_files).collect()
        )
        if (n_available := sum(selected_files.values())) > n_rows:
            return df.filter(file_path.isin(list(selected_files))).sample(
                fraction=n_rows / n_available, seed=0
            )
    return df.sample(fraction=min(1.0, n_rows / max(df.count(), 1)), seed=0)
