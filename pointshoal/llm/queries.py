"""Predefined queries that take ``(spark, data_dir)`` and apply a corpus operator to a whole table."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.llm import web
from pointshoal.llm.embedding_dedup import embedding_near_duplicates
from pointshoal.llm.infilling import fill_in_middle, restored_text
from pointshoal.llm.language_id import LanguageModel, identify_language
from pointshoal.llm.line_dedup import drop_repeated_lines
from pointshoal.llm.mixing import mix_sources
from pointshoal.llm.packing import pack_pieces
from pointshoal.llm.quality_classifier import QualityClassifier, score_quality
from pointshoal.llm.quality_rules import BASE_RULES, apply_quality_rules
from pointshoal.llm.secret_scan import LEARNED_KIND, scan_secrets
from pointshoal.llm.sentence_pieces import decode_pieces, encode_pieces
from pointshoal.llm.text import text_or_empty, word_count
from pointshoal.llm.text_dedup import jaccard_join
from pointshoal.llm.tokens import WORD_CACHE_SIZE, ID_TYPE, token_pieces, tokenizer_path
from pointshoal.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from pointshoal.sources import filesystem
from pointshoal.staging import new_scratch_path, scratch_scope

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
# Weights are assigned to sources round-robin. The total budget is 1.5x the corpus, with at most two epochs per source.
MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
# The largest single-file table that is repartitioned for expensive work, and the minimum size of each partition.
LONE_FILE_BYTES, PART_BYTES = 256 << 20, 2 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a corpus table, repartitioning small single files for work that costs far more per row than a shuffle.

    A small file usually has one row group, which would be processed by a single task. Directories and larger files
    keep their input partitioning.
    """
    df = read_corpus(spark, data_dir, name)
    fs, path = filesystem.resolve_path(spark, f"{data_dir}/{name}.parquet")
    file_size = fs.getFileStatus(path).getLen() if fs.isFile(path) else 0
    n_partitions = min(file_size // PART_BYTES, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and file_size <= LONE_FILE_BYTES
        else df
    )


def pack_documents(
    docs: DataFrame, with_ids: bool, cached_words: int = WORD_CACHE_SIZE
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with a checksum of its token ids and, optionally, the ids.

    The ids are as large as the corpus, so pieces that include them are packed without a shuffle.
    """
    pieces_df = token_pieces(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH, cached_words=cached_words
    )
    pieces_df = pieces_df.withColumn("ids_crc32", F.crc32("ids"))
    packed_df = pack_pieces(
        pieces_df if with_ids else pieces_df.drop("ids"),
        SEQUENCE_LENGTH,
        shuffle=not with_ids,
    )
    return packed_df.select(sorted(packed_df.columns, key="ids".__eq__))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), with_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document when sources are mixed according to ``MIX_CONFIG``."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes_df = docs.select(
        "doc_id", "source", word_count(text_or_empty("text")).alias("size")
    )
    return mix_sources(sizes_df, **MIX_CONFIG, whole_documents=False).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, returning line counts and a digest of the remaining text."""
    return drop_repeated_lines(
        read_corpus(spark, data_dir, "documents"), min_documents=10
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.95), connected component and keep flag."""
    return embedding_near_duplicates(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts and a digest of the fixed-pattern spans, plus all spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            serialize_spans(
                F.filter("secrets", lambda span: span["kind"] != LEARNED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate them and read back each page's record."""
    deduplicated_path = new_scratch_path(spark, "archives")
    with scratch_scope(spark):
        crawl_path = new_scratch_path(spark, "crawl")
        write_archives(read_corpus(spark, data_dir, "pages"), crawl_path)
        deduplicate_archives(spark, crawl_path, deduplicated_path)
    records_df = resolve_revisits(
        read_archives(spark, deduplicated_path, payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on word 5-grams)."""
    clusters_df = jaccard_join(
        read_corpus(spark, data_dir, "documents"), threshold=0.8, n=5
    )
    return clusters_df.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(
        read_corpus_repartitioned(spark, data_dir, "documents"), report=metric_names
    )
    base_failed = reduce(
        operator.or_, (rule.rejects(evaluated_df) for rule in BASE_RULES)
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def _read_documents_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union documents and pages. Each row has a ``doc_id`` or a ``page_id``; documents use ``source`` as ``host``."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", F.col("source").alias("host")
    )
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id",
        web.extract_visible_text(F.col("html")).alias("text"),
        web.extract_host(F.col("url")).alias("host"),
        web.extract_path_section(F.col("url")).alias("section"),
        web.extract_declared_language(F.col("html")).alias("declared"),
    )
    return docs.unionByName(pages, allowMissingColumns=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and page using its host, its section and a classifier fitted to the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    classifier = QualityClassifier.fit(docs, labels)
    group_levels = [F.col("host"), F.col("section")]
    return score_quality(
        _read_documents_and_pages(spark, data_dir),
        classifier,
        group_levels,
        keep=["doc_id", "page_id"],
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model fitted to a document sample labelled by ``lang``."""
    model = LanguageModel.fit(read_corpus(spark, data_dir, "documents"))
    texts_df = _read_documents_and_pages(spark, data_dir)
    return identify_language(
        texts_df, model, F.col("declared"), F.col("host"), keep=["doc_id", "page_id"]
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_path = tokenizer_path(PIECE_MODEL_FILE)
    encoded_df = encode_pieces(
        read_corpus_repartitioned(spark, data_dir, "documents"), model_path, packed=True
    )
    return decode_pieces(encoded_df, model_path).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) split, with digests of the example and the restored text."""
    examples_df = fill_in_middle(
        read_corpus(spark, data_dir, "documents"), percent=50, spm_percent=80, seed=42
    )
    return examples_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
