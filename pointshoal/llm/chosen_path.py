"""Candidate generation for a set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

As in that paper, a set is represented by the tokens of its MinHash signature. A bucket is split by sampling a few
signature positions: sets with the same tokens at those positions go to the same child bucket. The branching factor
is high enough for a similar pair to stay together on some path at any depth. Small buckets are searched by brute
force, and independent runs raise the recall to its target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.sampling import lot
from pointshoal.llm.batches import as_matrix, coalesce_batches, iter_sorted_groups
from pointshoal.llm.links import adjacency_component_roots
from pointshoal.llm.shingles import SIGNATURE_LENGTH
from pointshoal.operators.relational import (
    disable_broadcast,
    repartition_for_fanout,
    union_all,
)
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage

# A bucket that is still oversized at this depth is emitted as one group, like a bucket whose sets are all similar.
MAX_DEPTH = 8
# Bucket sizes are estimated from a sample. This is the expected sample size for a bucket at the size limit.
_SAMPLE_PER_BUCKET = 32
_NUM_PROBES = 6
_CHUNK_ROWS = 64


@dataclass(frozen=True)
class ChosenPathPlan:
    """Search parameters: ``runs`` trees whose nodes split in ``branches`` ways on ``tokens`` tokens each.

    Two sets in a small bucket are candidates if their signatures match in at least ``min_agreement`` positions.
    """

    runs: int
    branches: int
    tokens: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> ChosenPathPlan:
        """Return the plan with the fewest runs that reaches ``recall`` for pairs at ``threshold``, at any depth."""
        tokens = max((k for k in range(1, 9) if threshold**k >= 0.5), default=1)
        branches = math.ceil(2 / threshold**tokens)
        n_positions = SIGNATURE_LENGTH
        n_matches = np.arange(n_positions + 1)
        binomial_coeffs = np.array(
            [math.comb(n_positions, k) for k in n_matches], dtype=float
        )
        match_pmf = (
            binomial_coeffs
            * threshold**n_matches
            * (1 - threshold) ** (n_positions - n_matches)
        )
        min_agreement = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100))
        survival_prob = np.ones(n_positions + 1)
        for _ in range(MAX_DEPTH):
            survival_prob = (
                1
                - (1 - (n_matches / n_positions) ** tokens * survival_prob) ** branches
            )
        for runs in count(1):
            if (match_pmf * (1 - (1 - survival_prob) ** runs))[
                min_agreement:
            ].sum() >= recall:
                return cls(runs, branches, tokens, min_agreement)


def _expand_paths(parents: DataFrame, branches: int, tokens: int) -> DataFrame:
    positions = [
        F.pmod(F.xxhash64("path", "branch", F.lit(i)), F.lit(SIGNATURE_LENGTH))
        for i in range(tokens)
    ]
    path = F.xxhash64(
        "path",
        "branch",
        *(F.col("signature")[position.cast("int")] for position in positions),
    )
    children = parents.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(branches)))
    )
    return children.select("node", "digest", "sketch", path.alias("path"))


def _find_oversized_buckets(
    children: DataFrame, plan: ChosenPathPlan, bucket_rows: int, may_split: bool
) -> DataFrame:
    """Return ``path, anchor, split`` per oversized bucket. A bucket is split if that should halve its pair count."""
    fraction = min(_SAMPLE_PER_BUCKET / bucket_rows, 1.0)
    probe_cols = [f"probe_{i}" for i in range(_NUM_PROBES)]
    buckets = children.filter(lot("digest") < fraction).groupBy("path")
    buckets = buckets.agg(
        F.count("*").alias("sampled"),
        F.min_by("node", F.xxhash64("digest")).alias("anchor"),
        *(
            F.min_by("sketch", F.xxhash64("digest", "path", F.lit(name))).alias(name)
            for name in probe_cols
        ),
    )
    hamming_distances = [
        F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
        for a, b in combinations(probe_cols, 2)
    ]
    similarity = F.greatest(
        1 - sum(hamming_distances) / (32 * len(hamming_distances)), F.lit(0)
    )
    should_split = F.lit(may_split) & (plan.branches * similarity**plan.tokens < 0.5)
    return buckets.filter(F.col("sampled") > fraction * bucket_rows).select(
        "path", "anchor", should_split.alias("split")
    )


def _group_similar_in_bucket(
    bucket: pa.RecordBatch, min_agreement: int
) -> dict[str, np.ndarray]:
    nodes = bucket["node"].to_numpy()
    signatures = as_matrix(bucket["signature"])
    chunks = (
        signatures[start : start + _CHUNK_ROWS, None]
        for start in range(0, len(nodes), _CHUNK_ROWS)
    )
    adjacency = np.vstack(
        [
            (chunk == signatures).sum(axis=2, dtype=np.uint8) >= min_agreement
            for chunk in chunks
        ]
    )
    np.fill_diagonal(adjacency, False)
    has_match = adjacency.any(axis=1)
    return {
        "node": nodes[has_match],
        "anchor": nodes[adjacency_component_roots(adjacency)[has_match]],
    }


def _compare_within_buckets(
    leaves: DataFrame, items: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare signatures within each small bucket. Many paths yield identical buckets, so deduplicate them first."""
    buckets = leaves.groupBy("path").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    buckets = (
        buckets.filter(F.size("nodes") > 1)
        .groupBy("nodes")
        .agg(F.min("path").alias("path"))
    )
    members = disable_broadcast(
        buckets.select("path", F.explode("nodes").alias("node"))
    )
    members = repartition_for_fanout(
        members.join(items.select("node", "digest", "signature"), "node"), "path"
    )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            _group_similar_in_bucket(bucket, min_agreement)
            for bucket in iter_sorted_groups(batches, ["path"])
        )

    return (
        members.sortWithinPartitions("path", "digest")
        .drop("digest")
        .mapInArrow(search_buckets, "node long, anchor long")
    )


def find_candidate_groups(
    items: DataFrame, plan: ChosenPathPlan, bucket_rows: int
) -> DataFrame:
    """Return ``node, anchor`` rows, where items that share an anchor may be similar. An anchor is in its own group.

    ``items`` has ``node, digest, signature, sketch``. All runs are expanded together, one level at a time. An
    oversized bucket that would not benefit from splitting becomes one group, with no pairwise comparison here.
    """
    parents = items.withColumn("path", F.lit(0).cast("long"))
    branches = plan.runs * plan.branches
    leaves, unsplit_groups = [], []
    for depth in count(1):
        children = _expand_paths(parents, branches, plan.tokens)
        oversized = _find_oversized_buckets(
            children, plan, bucket_rows, may_split=depth < MAX_DEPTH
        )
        oversized = Lookup(oversized, ["path"], to_split=F.count_if("split"))
        children = children.select("node", "path")
        if not oversized.n_rows:
            leaves.append(children)
            break
        children = stage(oversized.join(children, "left"))
        leaves.append(children.filter("split IS NULL").select("node", "path"))
        unsplit_groups.append(children.filter("NOT split").select("node", "anchor"))
        if not oversized.seen["to_split"]:
            break
        nodes_to_expand = Lookup(
            children.filter("split").select("node", "path"), ["node"]
        )
        parents = nodes_to_expand.join_unsalted(items, "inner")
        branches = plan.branches
    return union_all(
        [
            _compare_within_buckets(union_all(leaves), items, plan.min_agreement),
            *unsplit_groups,
        ]
    ).distinct()
