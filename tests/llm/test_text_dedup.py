import random

import pytest

from pointshoal.llm import drop_near_duplicates, jaccard_join, text_dedup
from pointshoal.llm.chosen_path import ChosenPathPlan
from pointshoal.llm.links import compare_blocks as compare
from pointshoal.operators import skew
from tests.llm.support import (
    sort_rows,
    degrees_and_components,
    generate_text,
    make_text_df,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted


def brute_force_duplicates(rows, threshold=0.8):
    ids = [doc_id for doc_id, _ in rows]
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    degrees, component_ids = degrees_and_components(
        ids,
        [
            [len(a & b) / len(a | b) >= threshold for b in shingle_sets]
            for a in shingle_sets
        ],
    )
    return sort_rows(zip(ids, component_ids, degrees))


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited)


def test_clusters_chains_and_templates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "BLOCK_SETS", 25)
    rng = random.Random(0)
    chain_words = words("road", 900)
    cluster = [
        apply_random_edits(words("crowd", 150), rng.randint(0, 4), rng)
        for _ in range(200)
    ]
    chain = [" ".join(chain_words[start : start + 150]) for start in range(0, 750, 10)]
    templated = [
        f"{generate_text('template', 60)} {generate_text(seed, 70)}"
        for seed in range(250)
    ]
    texts = (
        cluster
        + chain
        + templated
        + [apply_random_edits(text.split(), 2, rng) for text in templated[:40]]
    )
    rows = list(zip(rng.sample(range(10**12), len(texts)), texts))
    assert collect_sorted(
        jaccard_join(make_text_df(spark, rows), bucket_rows=24)
    ) == brute_force_duplicates(rows)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    compared_counts = []
    monkeypatch.setattr(
        text_dedup,
        "compare_blocks",
        lambda *args: compared_counts.append(args[0].count()) or compare(*args),
    )
    rng = random.Random(0)
    original = words("crowd", 200)
    cluster_df = make_text_df(
        spark,
        [(doc_id, apply_random_edits(original, 1, rng)) for doc_id in range(3000)],
    )
    assert collect_sorted(jaccard_join(cluster_df)) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]
    assert compared_counts == [0]


NUMBERED_WORDS = [f"w{i}" for i in range(120)]
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "two words"),
    (5, "Two\tWORDS "),
    (6, "two words more"),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40) + " end"),
    (7, generate_text(8, 40)),
    (None, generate_text(8, 40)),
    (None, generate_text(9, 40)),
    (10, generate_text(10, 50_000)),
    (11, generate_text(10, 50_000) + " " + generate_text(11, 5000)),
    (12, generate_text(10, 30_000) + " " + generate_text(12, 20_000)),
    (20, " ".join(NUMBERED_WORDS[:104])),
    (21, " ".join(NUMBERED_WORDS[:84])),
    (22, " ".join(NUMBERED_WORDS[21:104])),
]


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    actual = collect_sorted(
        jaccard_join(
            with_conflicting_columns(
                make_text_df(spark, EDGE_CASE_DOCUMENTS), "class_id", "signature"
            )
        )
    )
    assert actual == brute_force_duplicates(EDGE_CASE_DOCUMENTS)
    assert actual[-3:] == [(20, 20, 1), (21, 20, 1), (22, 22, 0)]


def test_keeps_one_row_per_duplicate_group_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    docs = with_conflicting_columns(make_text_df(spark, EDGE_CASE_DOCUMENTS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "key") == [
        (doc_id, "own") for doc_id in (None, 1, 4, 6, 7, 7, 10, 12, 20, 22)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_text_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_run_count_is_non_decreasing_with_recall(threshold):
    runs = [
        ChosenPathPlan.for_recall(threshold, recall).runs
        for recall in (0.8, 0.99, 0.9999)
    ]
    assert runs == sorted(runs) and runs[0] == 1
