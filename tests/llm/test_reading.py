from pyspark.sql import functions as F

from pointshoal.llm import queries
from tests.support import physical_plan, collect_sorted, sample_data_dir


def test_repartitions_only_single_small_file(spark, monkeypatch, tmp_path):
    data_dir = str(sample_data_dir("sf0.001"))
    source_df = queries.read_corpus(spark, data_dir, "documents")
    monkeypatch.setattr(queries, "PART_BYTES", 1)
    repartitioned_df = queries.read_corpus_repartitioned(spark, data_dir, "documents")
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert collect_sorted(repartitioned_df, *source_df.columns) == collect_sorted(
        source_df, *source_df.columns
    )

    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert "Exchange" not in physical_plan(
        queries.read_corpus_repartitioned(spark, str(tmp_path), "documents")
    )
    monkeypatch.setattr(queries, "LONE_FILE_BYTES", 100)
    assert "Exchange" not in physical_plan(
        queries.read_corpus_repartitioned(spark, data_dir, "documents")
    )
