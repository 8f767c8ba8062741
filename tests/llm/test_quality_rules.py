import random
from collections import Counter

from pyspark.sql import functions as F

from pointshoal.llm import Rule, apply_quality_rules, profile_rules
from pointshoal.llm.quality_rules import DEFAULT_RULES, METRICS, RuleProfile
from tests.llm.support import (
    sort_rows,
    generate_text,
    make_text_df,
    with_conflicting_columns,
    words,
)
from tests.support import physical_plan, collect_sorted

EMPTY_RULE_PROFILE = RuleProfile(Counter(), {})


def reference_text_metrics(text):
    tokens = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a\n",
        "b ",
        "😀# ",
        "\r\n",
        " \n",
        "a ",
    ]
    texts = [
        None,
        "",
        "a " * 8,
        "a " * 9,
        "ab c d e f g h i a bc d e f g h i",
        (generate_text(1, 20_000) + " ") * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "x"), (4, texts[4])]
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(make_text_df(spark, rows), "n_words", "known"),
        report=metric_names,
    )
    assert collect_sorted(result_df, "doc_id", *metric_names, "words") == sort_rows(
        (doc_id, *reference_text_metrics(text), "own") for doc_id, text in rows
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic texts, keyed by the rule each is designed to fail.
    low_quality_texts = {
        "too_few_words": generate_text(1, 19),
        "repeated_passages": f"{generate_text(2, 16)} {generate_text(3, 68)} {generate_text(2, 16)}",
        "many_symbols": " | ".join(words(4, 40)),
        "mostly_capitals": generate_text(5, 40).upper(),
        "mostly_digits": " ".join(str(number**3) for number in range(10, 50)),
        "repeated_lines": "\n".join([generate_text(6, 60), *["more"] * 6]),
        "odd_word_length": " ".join(word * 8 for word in words(7, 40)),
    }
    clean_texts = [
        generate_text(8, 20),
        f"{generate_text(9, 15)} x {generate_text(10, 68)} y {generate_text(9, 15)}",
    ]
    docs = make_text_df(spark, enumerate([*low_quality_texts.values(), *clean_texts]))
    result_rows = collect_sorted(
        apply_quality_rules(docs, profile=EMPTY_RULE_PROFILE),
        "doc_id",
        "rejected_by",
        "kept",
    )
    assert [row[1:] for row in result_rows] == [
        *((name, False) for name in low_quality_texts),
        (None, True),
        (None, True),
    ]
    reversed_rules_df = apply_quality_rules(
        docs, DEFAULT_RULES[::-1], profile=EMPTY_RULE_PROFILE
    )
    assert collect_sorted(reversed_rules_df.filter("kept"), "doc_id") == [(7,), (8,)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 1000, "broad": 10, "shadowed": 11, "narrow": 10, "idle": 2}
    rejections = {
        frozenset({"broad", "shadowed", "slow"}): 50,
        frozenset({"narrow"}): 5,
        frozenset({"slow"}): 30,
    }
    ordered_rules = RuleProfile(costs, rejections).order(
        [Rule(name, None) for name in costs]
    )
    assert [rule.name for rule in ordered_rules] == [
        "broad",
        "narrow",
        "slow",
        "idle",
        "shadowed",
    ]


def test_rule_cost_excludes_already_computed_metrics():
    rejections = {
        frozenset({"opener"}): 90,
        frozenset({"follower"}): 1,
        frozenset({"loner"}): 5,
    }
    metric_costs = {
        "opener": {"shared": 100},
        "follower": {"shared": 100},
        "loner": {"own": 10},
    }
    profile = RuleProfile(dict.fromkeys(metric_costs, 1), rejections, metric_costs)
    rules = [Rule(name, None) for name in metric_costs]
    assert [rule.name for rule in profile.order(rules)] == [
        "opener",
        "follower",
        "loner",
    ]
    assert [rule.name for rule in profile.order(rules, known=["own"])] == [
        "loner",
        "opener",
        "follower",
    ]


def test_shared_metric_is_computed_once_and_skipped_for_rejected_documents(
    spark, monkeypatch
):
    monkeypatch.setitem(
        METRICS, "inverse", lambda text, words: F.ceil(1 / (F.size(words) - 1))
    )
    shared_metric_rules = [
        Rule("low", lambda m: m["inverse"] < 1),
        Rule("high", lambda m: m["inverse"] > 1),
    ]
    docs = make_text_df(spark, [(1, "short"), (2, generate_text(1, 30))])
    result_df = apply_quality_rules(
        docs, [DEFAULT_RULES[0], *shared_metric_rules], profile=EMPTY_RULE_PROFILE
    )
    assert physical_plan(result_df.filter("kept")).upper().count("CEIL(") == 1
    assert collect_sorted(result_df, "doc_id", "kept") == [(1, False), (2, True)]


def test_profiling_measures_cost_and_selectivity(spark):
    rules = [
        Rule("costly", lambda m: m["n_repeat_words"] > 0),
        Rule("cheap", lambda m: m.text.startswith("x")),
    ]
    docs = make_text_df(
        spark,
        [
            (seed, "x " * 20 * (seed < 10) + generate_text(seed, 3000))
            for seed in range(40)
        ],
    )
    profile = profile_rules(docs, rules)
    assert profile.rejections == {frozenset({"costly", "cheap"}): 10, frozenset(): 30}
    assert profile.order(rules) == rules[::-1]


def test_rules_short_circuit_after_first_rejection(spark):
    asserting_rule = Rule(
        "trap", lambda m: F.assert_true(m["n_words"] >= 20).isNotNull()
    )
    docs = make_text_df(spark, [(1, "short"), (2, generate_text(1, 30))])
    result_df = apply_quality_rules(
        docs, [DEFAULT_RULES[0], asserting_rule], profile=EMPTY_RULE_PROFILE
    )
    assert collect_sorted(result_df, "doc_id", "kept") == [(1, False), (2, True)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_text_df(spark, [])).collect() == []
