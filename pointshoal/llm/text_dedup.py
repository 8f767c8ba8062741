"""Near-duplicate text detection based on the Jaccard similarity of word n-grams.

Texts with identical shingle sets are deduplicated first. The Chosen Path algorithm then generates candidate groups
from MinHash signatures. Only the candidate texts are read again, and links are verified on their full shingle sets.

Large clusters of near-duplicates are delta-encoded against the cluster centre and compared in blocks. Links between
sets close to the centre are counted without pairwise comparison, so a dense cluster takes linear time.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.chosen_path import ChosenPathPlan, find_candidate_groups
from pointshoal.llm.links import (
    clique_link_stats,
    compare_blocks,
    deduplicate_by_digest,
    with_duplicate_classes,
)
from pointshoal.llm.shingles import shingle_set, shingle_summary
from pointshoal.llm.text import (
    document_key,
    with_matching_key_type,
    unnest_row,
    text_or_empty,
    join_findings,
)
from pointshoal.operators.components import lowest_connected
from pointshoal.operators.ranking import top_k_per_group
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, stage

# A block holds about BLOCK_SETS sets, or fewer if their total shingle count would exceed BLOCK_SHINGLES.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 21
_CHUNK_CELLS = 1 << 21
_CENTRE_SAMPLE_SIZE = 15


def _intersection_sizes(
    left: pa.ListArray, right: pa.ListArray, same: bool
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. If ``same`` is true, the diagonal is not meaningful."""
    sets = left if same else pa.concat_arrays([left, right])
    encoded = pc.dictionary_encode(sets.flatten())
    codes = encoded.indices.to_numpy()
    row_idx = np.repeat(np.arange(len(sets), dtype=np.int32), sets.value_lengths())
    doc_freq = np.bincount(codes)
    left_freq = np.bincount(codes[row_idx < len(left)], minlength=len(doc_freq))
    is_shared = doc_freq > 1 if same else (left_freq > 0) & (left_freq < doc_freq)
    shared_mask = is_shared[codes]
    col_idx = (np.cumsum(is_shared, dtype=np.int32) - 1)[codes[shared_mask]]
    row_idx = row_idx[shared_mask]

    overlaps = np.zeros((len(left), len(right)))
    n_shared = int(is_shared.sum())
    chunk_size = _CHUNK_CELLS // len(sets)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += incidence[: len(left)] @ incidence[-len(right) :].T
    return overlaps


def _jaccard_links(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the pairs whose Jaccard similarity is at least ``threshold``.

    ``shingles`` may hold full sets or deltas from a common centre, since both give the same symmetric difference.
    """
    length_sums = (
        left["shingles"].value_lengths().to_numpy()[:, None]
        + right["shingles"].value_lengths().to_numpy()
    )
    sym_diff_sizes = length_sums - 2 * _intersection_sizes(
        left["shingles"], right["shingles"], same=left is right
    )
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    return (size_sums - sym_diff_sizes) / (size_sums + sym_diff_sizes) >= threshold


def _required_block_count() -> Column:
    return F.ceil(
        F.sum(F.greatest(F.size("shingles"), F.lit(BLOCK_SHINGLES // BLOCK_SETS)))
        / BLOCK_SHINGLES
    )


def _build_candidate_sets(
    texts: DataFrame, nodes: DataFrame, groups: DataFrame, n: int
) -> DataFrame:
    """Return ``node, copies, size, draw, cell, shingles`` for each candidate.

    A cell is a connected component of overlapping candidate groups.
    """
    edges = groups.select(F.col("node").alias("src"), F.col("anchor").alias("dst"))
    cells = lowest_connected(edges, contracted=True).select(
        F.col("vertex").alias("node"), F.col("root").alias("cell")
    )
    members = nodes.select(
        "node", "key", "copies", "size", F.xxhash64("digest").alias("draw")
    ).join(cells, "node")
    candidates = join_findings(texts, F.col("key"), members, "inner").dropDuplicates(
        ["key"]
    )
    return candidates.withColumn("shingles", shingle_set(F.col("row.text"), n)).drop(
        "key", "row"
    )


def _delta_encode_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Replace each set with its symmetric difference from its cell's centre, the majority shingles of a sample.

    Sets flagged ``central`` are close enough to the centre that, by the triangle inequality, they form a clique.
    """
    sampled = top_k_per_group(sets, ["cell"], ["draw"], _CENTRE_SAMPLE_SIZE).select(
        "cell", F.explode("shingles").alias("shingle")
    )
    majority = (
        sampled.groupBy("cell", "shingle")
        .count()
        .filter(2 * F.col("count") > _CENTRE_SAMPLE_SIZE)
    )
    centres = Lookup(
        majority.groupBy("cell").agg(F.collect_list("shingle").alias("centre")),
        ["cell"],
    )
    sym_diff = F.concat(
        F.array_except("shingles", "centre"), F.array_except("centre", "shingles")
    )
    deltas = (
        centres.join(sets, "left")
        .withColumn("shingles", F.coalesce(sym_diff, "shingles"))
        .drop("centre")
    )
    return deltas.withColumn(
        "central",
        F.size("shingles") * (1 + threshold + 1e-9) <= F.col("size") * (1 - threshold),
    )


def _assign_blocks(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``block`` (negative for central sets) and ``partners``, the blocks holding members of the set's groups.

    Central blocks are never paired with each other.
    """
    block_counts = Lookup(
        sets.groupBy("cell", "central").agg(_required_block_count().alias("n_blocks")),
        ["cell", "central"],
    )
    block_id = F.pmod("draw", "n_blocks").cast("int")
    assigned = block_counts.join(sets).withColumn(
        "block", F.when(F.col("central"), -1 - block_id).otherwise(block_id)
    )
    memberships = assigned.select("node", "block").join(groups, "node")
    group_blocks = Lookup(
        memberships.groupBy("anchor").agg(F.collect_set("block").alias("blocks")),
        ["anchor"],
    )
    eligible_blocks = F.filter(
        "blocks", lambda other_block: F.greatest(other_block, "block") >= 0
    )
    partners = F.array_distinct(F.flatten(F.collect_list(eligible_blocks))).alias(
        "partners"
    )
    to_compare = (
        group_blocks.join(memberships)
        .groupBy("node")
        .agg(partners)
        .filter(F.size("partners") > 0)
    )
    return assigned.drop("central", "n_blocks").join(to_compare, "node")


def _verify_candidates(
    sets: DataFrame, groups: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidate pairs and return statistics for the confirmed links.

    Most cells fit in a single block. Only larger cells need delta encoding and block assignment.
    """
    link_fn = partial(_jaccard_links, threshold=threshold)
    large_cells = Lookup(
        sets.groupBy("cell")
        .agg(_required_block_count().alias("n_blocks"))
        .filter("n_blocks > 1"),
        ["cell"],
    )
    single_block_sets = sets.withColumns(
        {"block": F.lit(0), "partners": F.array(F.lit(0))}
    )
    if not large_cells.n_rows:
        return compare_blocks(single_block_sets, link_fn)
    delta_sets = stage(
        _delta_encode_sets(large_cells.join(sets, "left_semi"), threshold)
    )
    link_stats = compare_blocks(
        large_cells.join(single_block_sets, "left_anti").unionByName(
            _assign_blocks(delta_sets, groups)
        ),
        link_fn,
    )
    return link_stats.unionByName(
        clique_link_stats(delta_sets.filter("central").select("node", "copies", "cell"))
    )


def _find_duplicate_classes(
    docs: DataFrame,
    threshold: float,
    n: int,
    recall: float,
    bucket_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``key, id, digest, n_links, class_id, leads`` for every input row."""
    if not (0.2 <= threshold <= 1 and 0 < recall < 1 and n >= 1 and bucket_rows >= 2):
        raise ValueError(
            "give a threshold from 0.2 to 1, a recall between 0 and 1, n >= 1 and bucket_rows >= 2"
        )
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    summaries = stage(
        texts.withColumn("summary", shingle_summary(F.col("text"), n)).select(
            "key", "key.id", "summary.*"
        )
    )
    summary_aggs = (
        F.first(name).alias(name) for name in ("size", "signature", "sketch")
    )
    nodes, _ = deduplicate_by_digest(
        summaries, F.min("key").alias("key"), *summary_aggs
    )

    groups = stage(
        find_candidate_groups(
            nodes, ChosenPathPlan.for_recall(threshold, recall), bucket_rows
        )
    )
    sets = stage(_build_candidate_sets(texts, nodes, groups, n))
    classes = with_duplicate_classes(
        summaries.select("key", "id", "digest"),
        nodes,
        _verify_candidates(sets, groups, threshold),
    )
    release(nodes, groups, sets)
    return classes


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.999,
    *,
    bucket_rows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``<id_col>, class_id, n_links`` per row, linking texts with Jaccard similarity >= ``threshold``.

    Similarity is computed on lower-cased word n-grams of the full text. ``n_links`` is the number of other rows
    linked directly, and ``class_id`` is the minimum id in the connected component. Pairs below the threshold are
    never linked. A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs almost surely. Buckets of about ``bucket_rows`` sets are searched by brute force; larger buckets are not
    truncated.

    A text shorter than ``n`` words is a single n-gram, so it links only to exact duplicates. Null, empty and blank
    texts count as duplicates of each other, as do identical rows. Null ids sort last. Other columns are not read,
    and empty input gives empty output.
    """
    classes = _find_duplicate_classes(
        docs, threshold, n, recall, bucket_rows, id_col, text_col
    )
    return classes.select(F.col("id").alias(id_col), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.999,
    *,
    bucket_rows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``jaccard_join`` class, preserving all columns.

    Only rows with identical id and text are shuffled for the final deduplication.
    """
    classes = _find_duplicate_classes(
        docs, threshold, n, recall, bucket_rows, id_col, text_col
    )
    representatives = classes.filter("leads AND id <=> class_id")
    keys_to_keep = representatives.groupBy("digest").agg(
        F.min("key").alias("key"), (F.count("*") > 1).alias("may_repeat")
    )
    keys_to_keep = Lookup(
        keys_to_keep.drop("digest"), ["key"], n_repeated=F.count_if("may_repeat")
    )
    result = keys_to_keep.join(
        with_matching_key_type(
            docs, document_key(id_col, text_col), keys_to_keep.table
        ),
        keys=classes,
    )
    if keys_to_keep.seen["n_repeated"]:
        result = result.filter("NOT may_repeat").unionByName(
            result.filter("may_repeat").dropDuplicates(["key"])
        )
    return unnest_row(result)
