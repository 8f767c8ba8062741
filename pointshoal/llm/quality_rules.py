"""Heuristic quality rules, run as a short-circuit cascade of SQL expressions.

Rules are profiled on a sample to measure their cost and which documents they reject. They are then ordered greedily
by rejections per unit cost (Babu et al., 2004), and evaluation stops at the first rule that rejects a document. The
order affects performance, never which documents are kept. Metrics shared between rules are computed only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.sampling import sample_by_files
from pointshoal.llm.text import (
    WORD_PATTERN,
    nest_row,
    let,
    split_lines,
    unnest_row,
    text_or_empty,
    extract_words,
)
from pointshoal.operators.relational import optimization_barrier

REPEAT_WINDOW = 8


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by hashing every word once, then combining 1-, 2- and 4-word hashes pairwise."""

    def make_combiner(width: int) -> Callable[[Column], Column]:
        def combine_hashes(hashes: Column) -> Column:
            halves = (
                F.slice(hashes, start, F.size(hashes) - width)
                for start in (1, 1 + width)
            )
            return F.zip_with(
                *halves, lambda left, right: F.shiftleft(left, width).bitwiseXOR(right)
            )

        return combine_hashes

    return reduce(
        let,
        map(make_combiner, (1, 2, 4)),
        F.transform(words, lambda word: F.xxhash64(word)),
    )


def _filter_duplicated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose ``key`` occurs more than once. Sorting ``values`` must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a repeated window.

    Hashes rule out most texts and most windows cheaply. The remaining candidates are verified by comparing their words.
    """

    def find_repeated_starts(hashes: Column) -> Column:
        packed_hashes = F.transform(
            hashes, lambda value, i: F.shiftleft(value, 32) + i + 1
        )
        candidate_starts = F.transform(
            _filter_duplicated(packed_hashes, lambda x: F.shiftright(x, 32)),
            lambda x: F.pmod(x, 2**32),
        )

        def build_window(start: Column) -> Column:
            return F.struct(
                F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
                start.alias("start"),
            )

        return F.sort_array(
            _filter_duplicated(
                F.transform(candidate_starts, build_window),
                lambda window: window["text"],
            )["start"]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(find_repeated_starts(hashes), count_covered_words)
        )

    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(_window_hashes(words), count_repeated_words)
    )


# Count metrics available to rules, each computed from a text and its words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_characters(text, r"[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_digits": lambda text, words: _count_characters(text, "[0-9]"),
    "n_worded_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": lambda text, words: _count_words_in_repeated_windows(words),
}


@dataclass(frozen=True)
class TextMetrics:
    """Access to a text's ``METRICS`` by name. Metrics not precomputed in ``known`` are computed inline where used."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)
    asked_for: set[str] = field(default_factory=set, init=False)

    def __getitem__(self, name: str) -> Column:
        self.asked_for.add(name)
        return (
            self.known[name]
            if name in self.known
            else METRICS[name](self.text, self.words).cast("long")
        )

    def knowing(self, values: Mapping[str, Column]) -> TextMetrics:
        return TextMetrics(self.text, self.words, {**self.known, **values})


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], Column]

    @cached_property
    def needs(self) -> frozenset[str]:
        """The names of the metrics this rule depends on."""
        metrics = TextMetrics(F.col("text"), F.col("words"))
        self.rejects(metrics)
        return frozenset(metrics.asked_for)


BASE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("mostly_capitals", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
    Rule("mostly_digits", lambda m: 100 * m["n_digits"] > 40 * m["word_chars"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_worded_lines"]),
    Rule(
        "odd_word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
)


def _is_rejected(rule: Rule, metrics: TextMetrics) -> Column:
    return F.coalesce(rule.rejects(metrics), F.lit(False))


@dataclass(frozen=True)
class RuleProfile:
    """Rule costs and rejection counts measured on a sample.

    Attributes:
        cost: Nanoseconds spent evaluating each rule, excluding its metrics.
        rejections: The number of documents rejected by each combination of rules.
        measure_cost: For each rule, nanoseconds spent computing each metric it depends on.
    """

    cost: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]
    measure_cost: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    def order(self, rules: Sequence[Rule], known: Iterable[str] = ()) -> list[Rule]:
        """Order rules greedily by rejections of the remaining documents per unit cost, breaking ties by lower cost.

        A rule's cost excludes metrics that are precomputed (``known``) or already computed by an earlier rule.
        """
        pending_rules, remaining_rejections, known, ordered_rules = (
            list(rules),
            dict(self.rejections),
            set(known),
            [],
        )

        def get_priority(rule: Rule) -> tuple[float, float]:
            metric_costs = self.measure_cost.get(rule.name, {})
            cost = max(
                self.cost[rule.name]
                + sum(metric_costs[name] for name in metric_costs.keys() - known),
                1.0,
            )
            return (
                sum(
                    count
                    for names, count in remaining_rejections.items()
                    if rule.name in names
                )
                / cost,
                -cost,
            )

        while pending_rules:
            best_rule = max(pending_rules, key=get_priority)
            pending_rules.remove(best_rule)
            ordered_rules.append(best_rule)
            known.update(self.measure_cost.get(best_rule.name, ()))
            remaining_rejections = {
                names: count
                for names, count in remaining_rejections.items()
                if best_rule.name not in names
            }
        return ordered_rules


def _with_timing(value: Column) -> Column:
    """Wrap ``value`` in a struct with executor clock readings taken before and after it is evaluated."""
    start_ns, end_ns = (
        F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
        for _ in range(2)
    )
    return F.struct(
        start_ns.alias("began"), value.alias("value"), end_ns.alias("ended")
    )


def _total_elapsed_time(timed: Column) -> Column:
    return F.sum(timed["ended"] - timed["began"])


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = 2000,
    *,
    text_col: str = "text",
) -> RuleProfile:
    """Time each rule and its metrics on about ``sample_rows`` documents, sampled from a subset of the table's files."""
    sample_df = sample_by_files(docs, sample_rows).select(
        text_or_empty(text_col).alias("text")
    )
    sample_df = sample_df.withColumn(
        "words", optimization_barrier(extract_words(F.col("text")))
    )
    metric_names, metrics = sorted(
        {name for rule in rules for name in rule.needs}
    ), TextMetrics(F.col("text"), F.col("words"))
    sample_df = sample_df.select(
        "*", *(_with_timing(metrics[name]).alias(name) for name in metric_names)
    )
    metrics = metrics.knowing({name: F.col(name)["value"] for name in metric_names})
    sample_df = sample_df.withColumn(
        "trials",
        F.array(*(_with_timing(_is_rejected(rule, metrics)) for rule in rules)),
    )

    timings = [
        *(F.col("trials")[i] for i in range(len(rules))),
        *map(F.col, metric_names),
    ]
    outcomes = (
        sample_df.groupBy("trials.value")
        .agg(F.count("*"), F.array(*map(_total_elapsed_time, timings)))
        .collect()
    )
    rule_names = [rule.name for rule in rules]
    total_ns = [
        sum(elapsed_ns[i] for _, _, elapsed_ns in outcomes) for i in range(len(timings))
    ]
    metric_costs = dict(zip(metric_names, total_ns[len(rules) :]))
    return RuleProfile(
        cost=dict(zip(rule_names, total_ns)),
        rejections={
            frozenset(compress(rule_names, rejected_flags)): count
            for rejected_flags, count, _ in outcomes
        },
        measure_cost={
            rule.name: {name: metric_costs[name] for name in rule.needs}
            for rule in rules
        },
    )


def _first_failed_rule(rules: Sequence[Rule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule. Each metric is computed on first use and reused by later rules."""
    branches = []
    for i, rule in enumerate(rules):
        needed_later = {
            name for later_rule in rules[i + 1 :] for name in later_rule.needs
        }
        if shared_metric := min(
            rule.needs & needed_later - metrics.known.keys(), default=None
        ):
            rest = let(
                metrics[shared_metric],
                lambda value: _first_failed_rule(
                    rules[i:], metrics.knowing({shared_metric: value})
                ),
            )
            return F.coalesce(*branches, rest)
        branches.append(F.when(rule.rejects(metrics), rule.name))
    return F.coalesce(*branches)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    *,
    profile: RuleProfile | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``rejected_by``, ``kept`` and the ``METRICS`` named in ``report`` as columns, without a shuffle.

    ``kept`` is true if no rule rejects the document. ``rejected_by`` names the first failed rule, in the order derived
    from ``profile``. If no profile is given, one is measured here, so ``rejected_by`` may differ between runs for
    documents that fail several rules.

    Null text is treated as empty, so all its metrics are 0. A rule that evaluates to null does not reject. Texts are
    never truncated, and duplicate rows get the same result. Other columns pass through unless an output column has
    the same name. Empty input produces empty output.
    """
    if not rules:
        raise ValueError("give at least one rule")
    ordered_rules = (profile or profile_rules(docs, rules, text_col=text_col)).order(
        rules, known=report
    )
    df = nest_row(docs, text=text_or_empty(text_col)).withColumn(
        "words", optimization_barrier(extract_words(F.col("text")))
    )
    metrics = TextMetrics(F.col("text"), F.col("words"))
    if report:
        df = df.withColumn(
            "known",
            optimization_barrier(
                F.struct(*(metrics[name].alias(name) for name in report))
            ),
        )
        metrics = metrics.knowing({name: F.col("known")[name] for name in report})
    df = df.withColumn(
        "rejected_by", optimization_barrier(_first_failed_rule(ordered_rules, metrics))
    )
    return unnest_row(
        df,
        **metrics.known,
        rejected_by=F.col("rejected_by"),
        kept=F.isnull("rejected_by"),
    )
