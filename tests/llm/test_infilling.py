import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointshoal.llm import Sentinels, batches, fill_in_middle, restored_text
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.llm.support import (
    sort_rows,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted

UNIT_PATTERNS = {
    "word": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
# Synthetic texts containing sentinels, partial sentinels and non-ASCII whitespace.
TRICKY_TEXTS = (
    *EDGE_CASE_TEXTS,
    "a <P> b",
    "<S>",
    "x<M>",
    "< P> <S <M S> M> <",
    "  both  ends  ",
    "a\xa0b c\x1cd\x85e",
)
COLUMNS = ("doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars")


def reference_infilling_example(doc_id, text, unit, percent, spm_percent, seed):
    units = re.findall(UNIT_PATTERNS[unit], text := text or "")
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, text, len(units), "plain", None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if draws[3] % 100 < spm_percent:
        return (
            doc_id,
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            len(units),
            "spm",
            len(prefix),
            len(middle),
        )
    return (
        doc_id,
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        len(units),
        "psm",
        len(prefix),
        len(middle),
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_and_round_trip(spark, monkeypatch, unit):
    monkeypatch.setattr(batches, "SLICE_BYTES", 300)
    rows = [
        *enumerate(TRICKY_TEXTS * 8, start=-20),
        (None, "no id at all"),
        (2**62, generate_text(1, 9)),
        (2**62, generate_text(1, 9)),
    ]
    docs = make_text_df(spark, rows).withColumn(
        "original", F.coalesce("text", F.lit(""))
    )
    examples = fill_in_middle(docs, 70, 40, unit=unit, seed=5)
    assert collect_sorted(examples, *COLUMNS) == sort_rows(
        reference_infilling_example(*row, unit, 70, 40, 5) for row in rows
    )
    assert examples.filter(
        ~restored_text(F.col("text"), F.col("form")).eqNullSafe(F.col("original"))
    ).isEmpty()


@pytest.mark.parametrize(
    ("percent", "spm_percent"), [(0, 50), (100, 0), (100, 100), (50, 80)]
)
def test_form_distribution_matches_requested_percentages(spark, percent, spm_percent):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "'one two three' AS text")
    form_counts = Counter(
        form
        for form, in collect_sorted(fill_in_middle(docs, percent, spm_percent), "form")
    )
    expected_percents = {
        "plain": 100 - percent,
        "spm": percent * spm_percent / 100,
        "psm": percent * (100 - spm_percent) / 100,
    }
    assert {
        form: form_counts[form] / 50 for form in expected_percents
    } == pytest.approx(expected_percents, rel=0.1)


def test_custom_sentinels_round_trip(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    rows = [(doc_id, "keeps <P> and <|fim as text") for doc_id in range(20)] + [
        (20, "has <|fim_middle|> already")
    ]
    examples = fill_in_middle(
        make_text_df(spark, rows), 100, unit="character", sentinels=sentinels
    )
    assert collect_sorted(examples.filter("form = 'plain'"), "doc_id") == [(20,)]
    assert (
        collect_sorted(
            examples.select(
                "doc_id",
                restored_text(F.col("text"), F.col("form"), sentinels).alias("t"),
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    "marks",
    [("", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("||", "s", "m"), ("<p", "p>", "m")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_preserves_extra_columns_without_shuffle_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        make_text_df(spark, [(1, "one two")]), "form", "example"
    )
    docs = docs.withColumn("tags", F.expr("map('a', 'b')"))
    examples = fill_in_middle(docs, 100)
    assert examples.columns == [
        *docs.columns,
        "n_units",
        "prefix_chars",
        "middle_chars",
    ]
    assert examples.drop(*COLUMNS).collect() == docs.drop(*COLUMNS).collect()
    assert "Exchange" not in physical_plan(examples)
    assert fill_in_middle(docs.limit(0)).collect() == []
