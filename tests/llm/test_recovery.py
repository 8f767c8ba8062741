"""Test that results stay correct when shuffle output is lost mid-job and recomputed in a different row order."""

from pyspark.sql import functions as F

from pointshoal.llm import drop_repeated_lines, pack_pieces, packing
from pointshoal.operators import skew
from tests.support import (
    with_nondeterministic_order,
    physical_plan,
    collect_with_shuffle_loss,
    collect_sorted,
)


def test_packing_is_deterministic_after_shuffle_loss(spark, monkeypatch):
    monkeypatch.setattr(packing, "STREAM_PIECES", 500)
    pieces = spark.range(2_000, numPartitions=2).withColumn(
        "length", F.col("id") % 60 + 1
    )
    packed = pack_pieces(
        with_nondeterministic_order(pieces), capacity=64, open_bins=8, lookahead=100
    )
    assert collect_with_shuffle_loss(packed) == collect_sorted(packed)


def test_line_dedup_emits_each_skewed_row_once_after_shuffle_loss(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(skew, "KEY_ROWS", 20)
    docs = spark.range(300, numPartitions=2).selectExpr(
        "id AS number", "if(id < 100, 0, id) AS doc_id"
    )
    docs = with_nondeterministic_order(
        docs.withColumn("text", F.concat(F.lit("menu\nstory "), "doc_id"))
    )
    cleaned = drop_repeated_lines(docs, min_documents=10).select("number", "text")
    assert "RoundRobinPartitioning" in physical_plan(cleaned)
    assert collect_with_shuffle_loss(cleaned) == [
        (i, f"story {i if i >= 100 else 0}") for i in range(300)
    ]
