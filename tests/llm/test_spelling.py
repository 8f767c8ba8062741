import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointshoal.llm import group_spelling_variants, one_edit, word_occurrences
from pointshoal.operators import skew
from pointshoal.operators.relational import create_literal_df, union_all
from tests.llm.support import sort_rows, make_text_df, with_conflicting_columns
from tests.support import collect_sorted

# All words and misspellings in these tests are synthetic.


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts, min_length=5, min_count=3, ratio=2):
    """Compute the expected spelling variant groups by comparing all pairs of words."""
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sort_rows(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def make_occurrences_df(spark, counts):
    return create_literal_df(spark, "word string, n int", counts.items()).selectExpr(
        "explode(array_repeat(word, n)) AS word"
    )


def test_forms_ties_and_chains_match_expected_values(spark):
    counts = {
        "colour": 3,
        "color": 6,
        "dolor": 6,
        "dolors": 12,
        "dolours": 24,
        "colon": 11,
        "rare": 9,
        "colors": 2,
    }
    assert collect_sorted(
        group_spelling_variants(
            make_occurrences_df(spark, counts | {"lonely": 3, "ocolr": 3})
        )
    ) == [
        ("colon", None, "colon", 11, 1, None),
        ("color", None, "color", 6, 3, None),
        ("colour", "color", "color", 3, 1, 6),
        ("dolor", "dolors", "dolours", 6, 2, 12),
        ("dolors", "dolours", "dolours", 12, 2, 24),
        ("dolours", None, "dolours", 24, 1, None),
        ("lonely", None, "lonely", 3, 0, None),
        ("ocolr", None, "ocolr", 3, 0, None),
    ]


@pytest.mark.parametrize(
    "bucket_rows", [6, 10_000], ids=["split buckets", "whole buckets"]
)
def test_dense_vocabulary_matches_brute_force(
    spark, monkeypatch, checked_plans, bucket_rows
):
    monkeypatch.setattr(one_edit, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(0)
    words = ("".join(rng.choices("aaabbé￿😀", k=rng.randint(1, 9))) for _ in range(900))
    counts = {word: rng.choice([1, 1, 2, 3, 6, 12, 30]) for word in words}
    groups = group_spelling_variants(
        make_occurrences_df(spark, counts), min_length=1, min_count=1, ratio=1.5
    )
    assert collect_sorted(checked_plans(groups, python=False)) == brute_force_variants(
        counts, 1, 1, 1.5
    )


def test_long_chain_resolves_to_root_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    counts = {"chain" + "s" * step: 3 << step for step in range(12)}
    assert collect_sorted(
        group_spelling_variants(make_occurrences_df(spark, counts))
    ) == brute_force_variants(counts)


def test_bucket_size_is_bounded_for_words_with_long_common_prefix(spark, monkeypatch):
    levels = []
    original_bounded_buckets = one_edit._bounded_buckets
    monkeypatch.setattr(
        one_edit,
        "_bounded_buckets",
        lambda df: levels.extend(original_bounded_buckets(df)) or levels,
    )
    words = [
        ("international" + "".join(suffix),)
        for suffix in itertools.product("abcdefgh", repeat=4)
    ]
    pairs = one_edit.find_one_edit_pairs(create_literal_df(spark, "word string", words))
    assert pairs.count() == len(words) * 4 * 7 // 2
    assert (
        union_all(levels).groupBy("bucket").count().agg(F.max("count")).first()[0]
        <= one_edit.BUCKET_ROWS
    )


def test_very_long_words_are_compared_without_truncation(spark):
    stem = "abcé" * 3_000
    words = [
        stem,
        stem + "x",
        "x" + stem,
        stem[:-1],
        "z" + stem[1:],
        stem[:-1] + "z",
        stem[:-2] + "zz",
        stem + "xy",
    ]
    counts = {word: 3 + 2 * i for i, word in enumerate(words)} | {None: 5, "": 5}
    assert collect_sorted(
        group_spelling_variants(make_occurrences_df(spark, counts))
    ) == brute_force_variants(counts)


def test_word_occurrences_covers_all_rows_and_lowercases_only_ascii(spark):
    rows = [
        (1, "École, ÉCOLE-école 12ab×c"),
        (None, "Twice"),
        (None, "Twice"),
        (2, None),
        (3, ""),
        (4, "Žaba İz"),
    ]
    occurrences = word_occurrences(
        with_conflicting_columns(make_text_df(spark, rows), "word", "run")
    )
    expected = {
        (1, "École"): 2,
        (1, "école"): 1,
        (1, "ab×c"): 1,
        (None, "twice"): 2,
        (4, "aba"): 1,
        (4, "z"): 1,
    }
    assert Counter(collect_sorted(occurrences)) == expected


def test_handles_extra_columns_empty_input_and_invalid_ratio(spark):
    words = with_conflicting_columns(
        make_occurrences_df(spark, {"hello": 6, "hallo": 3}),
        "n",
        "form",
        "root",
        "bucket",
    )
    assert collect_sorted(group_spelling_variants(words)) == brute_force_variants(
        {"hello": 6, "hallo": 3}
    )
    assert (
        collect_sorted(
            group_spelling_variants(word_occurrences(make_text_df(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError, match="circles"):
        group_spelling_variants(words, ratio=1)
