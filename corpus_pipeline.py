"""Pipeline that turns raw documents into packed training sequences using the ``pointshoal.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``. Its result is written as Parquet and read back as the next stage's
``docs``, so losing an executor never triggers recomputation of an earlier stage.

All stages process texts without truncation, accept nulls in any column, ignore columns outside ``COLUMNS`` and
return no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.llm import (
    apply_quality_rules,
    drop_near_duplicates,
    drop_repeated_lines,
    mix_documents,
)
from pointshoal.llm.queries import MIX_CONFIG, pack_documents, read_corpus_repartitioned
from pointshoal.staging import release, stage_scoped

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Executor heaps are fully grown by the last stage, which leaves little memory for the tokenizer cache.
CACHED_WORDS = 80_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts fail; duplicate rows get the same result."""
    return apply_quality_rules(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and update ``n_chars``. Keeps all rows; null text becomes empty."""
    cleaned = drop_repeated_lines(docs.select(*COLUMNS), min_documents=10)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs.select(*COLUMNS), threshold=0.8, n=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the mix weights. Drops texts without words; null counts as a source."""
    return mix_documents(docs.select(*COLUMNS), **MIX_CONFIG, offsets=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every row, including duplicates, with their token ids and positions in the sequences."""
    return pack_documents(docs, with_ids=True, cached_words=CACHED_WORDS)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_corpus_repartitioned(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        result = stage_scoped(spark, partial(stage_fn, spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
