"""Synthetic text generators and brute-force reference implementations for the corpus tests."""

import random

import numpy as np

from pointshoal.operators.relational import create_literal_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "sun",
    "ve",
    "dor",
    "pa",
    "ni",
    "sel",
    "ur",
    "the",
)


def words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed, count, syllables=SYLLABLES):
    return " ".join(words(seed, count, syllables))


def make_text_df(spark, rows):
    return create_literal_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with operators' internal column names, one that needs quoting, and ``extra_names``."""
    col_names = (
        "row",
        "key",
        "id",
        "count",
        "node",
        "digest",
        "words",
        "number",
        "_salt",
        "odd.name",
        *extra_names,
    )
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in col_names))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def degrees_and_components(ids, adjacency):
    """Return each row's degree and the lowest id in its connected component, given an adjacency matrix."""
    adjacency = np.array(adjacency, dtype=bool) & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        expanded := reachable.astype(np.float32) @ reachable.astype(np.float32) > 0,
        reachable,
    ):
        reachable = expanded
    components = (
        [ids[j] for j in np.flatnonzero(row) if ids[j] is not None] for row in reachable
    )
    return adjacency.sum(axis=1).tolist(), [
        min(member_ids, default=None) for member_ids in components
    ]


def reference_priors(paths, evidence, strength):
    """Return each row's prior: the leave-one-out mean evidence for its path, shrunk towards the parent path's prior."""
    priors = []
    for i, path in enumerate(paths):
        prior = (evidence.sum(axis=0) + 1) / (len(paths) + evidence.shape[1])
        for depth in (
            depth for depth, level in enumerate(path, start=1) if level is not None
        ):
            peer_indices = [
                j
                for j, other_path in enumerate(paths)
                if j != i and other_path[:depth] == path[:depth]
            ]
            prior = (evidence[peer_indices].sum(axis=0) + strength * prior) / (
                len(peer_indices) + strength
            )
        priors.append(prior)
    return np.array(priors)


def normalise_rows(weights):
    return weights / weights.sum(axis=1, keepdims=True)
