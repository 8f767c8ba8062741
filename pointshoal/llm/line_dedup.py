"""Remove boilerplate lines that repeat across documents, such as menus, footers and licences.

Lines are shuffled only as hashes and positions. Each text is rebuilt from its original row, so it never has to be
reassembled from shuffled lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.text import (
    WHITESPACE,
    ascii_lower,
    document_key,
    fingerprint,
    let,
    split_lines,
    unnest_row,
    text_or_empty,
    join_findings,
)
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, stage


def _hash_lines(
    docs: DataFrame, key: Column, text: Column, min_length: int
) -> DataFrame:
    """Return ``key, position, line_hash`` for every line with at least ``min_length`` characters after trimming."""
    keyed = docs.select(key.alias("key"), text.alias("text"))
    lines = keyed.select(
        "key", F.posexplode_outer(split_lines(F.col("text"))).alias("position", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
        F.length("line") >= min_length
    )
    lines = lines.withColumn("line", ascii_lower(F.col("line")))
    return lines.select(
        "key", "position", fingerprint(F.col("line")).alias("line_hash")
    )


def _drop_lines(lines: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from every text the lines that occur in at least ``min_documents`` documents.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII letters. Lines with
    fewer than ``min_length`` code points after trimming are always kept. Adds ``n_lines``, the line count before
    removal, and ``dropped_lines``, the zero-based positions of the removed lines.

    No rows are dropped. A null text counts as one empty line and is returned empty, as is a text whose lines are
    all removed. Rows that share an id, including null, count as one document no matter how often they contain a
    line, and each is cleaned independently. Very long texts are cleaned in full, in time linear in the line count.
    Other columns pass through, unless replaced by an added column of the same name. Empty input returns an empty
    result.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    key = document_key(id_col, text_col)
    lines = stage(_hash_lines(docs, key, text_or_empty(text_col), min_length))
    doc_frequencies = (
        lines.select("line_hash", "key.id").distinct().groupBy("line_hash").count()
    )
    repeated_hashes = Lookup(
        doc_frequencies.filter(F.col("count") >= min_documents).select("line_hash"),
        ["line_hash"],
    )
    dropped_positions = (
        repeated_hashes.join(lines)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    annotated_docs = join_findings(docs, key, dropped_positions, "left")
    release(lines, repeated_hashes.table)

    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    cleaned_text = let(
        split_lines(text), lambda all_lines: _drop_lines(all_lines, F.col("dropped"))
    )
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unnest_row(
        annotated_docs,
        **{text_col: F.when(F.isnull("dropped"), text).otherwise(cleaned_text)},
        n_lines=newline_count.cast("long") + 1,
        dropped_lines=F.coalesce("dropped", F.array()),
    )
