import pytest
from pyspark.sql import functions as F

from pointshoal.llm.sampling import sample_by_files


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Return a Parquet table of 20 files, each with 500 consecutive ids."""
    path = str(tmp_path_factory.mktemp("sampled") / "rows")
    spark.range(0, 10_000, numPartitions=20).withColumn(
        "text", F.lit("a text")
    ).write.parquet(path)
    return spark.read.parquet(path)


def sampled_file_ids(sample):
    return {row.id // 500 for row in sample.collect()}


def test_scans_only_sampled_files(table):
    sample = sample_by_files(table.select("id", "text"), 300, n_files=4)
    assert len(sampled_file_ids(sample)) == 4
    assert (
        sample._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 4
    )
    assert sample.columns == ["id", "text"] and 240 <= sample.count() <= 360
    assert sorted(sample.collect()) == sorted(
        sample_by_files(table, 300, n_files=4).collect()
    )


def test_skips_files_with_no_rows_matching_filter(table):
    assert sampled_file_ids(
        sample_by_files(table.filter("id >= 9000"), 300, n_files=2)
    ) == {18, 19}


def test_falls_back_to_full_table_when_files_are_small_or_unknown(table):
    assert len(sampled_file_ids(sample_by_files(table, 1000, n_files=1))) == 20
    assert (
        len(
            sampled_file_ids(
                sample_by_files(table.groupBy("id").count(), 300, n_files=1)
            )
        )
        == 20
    )


def test_handles_metadata_column_conflict_and_empty_input(spark, table):
    sample = sample_by_files(
        table.withColumn("_metadata", F.lit("own")), 300, n_files=4
    )
    assert {row["_metadata"] for row in sample.collect()} == {"own"}
    assert (
        sample_by_files(table.filter("id < 0"), 300).collect()
        == sample_by_files(spark.range(0), 300).collect()
        == []
    )
