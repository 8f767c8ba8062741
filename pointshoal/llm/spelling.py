"""Group the words of a corpus with their less frequent spelling variants.

The corpus is scanned once to compute word counts. All later steps operate only on the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.one_edit import find_one_edit_pairs
from pointshoal.llm.text import ascii_lower, named, text_or_empty
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, stage, stage_with_metrics

# Matches ASCII letters and the upper range of Latin-1.
LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"


def word_occurrences(
    docs: DataFrame,
    pattern: str = LETTERS_PATTERN,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one ``<id_col>, word`` row per match of ``pattern`` in the full text, with A-Z lower-cased.

    Null and empty texts produce no rows. Rows with null or duplicate ids are processed normally, and other columns
    are not read.
    """
    matches = F.explode(
        F.regexp_extract_all(text_or_empty(text_col), F.lit(pattern), 0)
    )
    matches_df = docs.select(named(id_col).alias("id"), matches.alias("run"))
    return matches_df.select(
        F.col("id").alias(id_col), ascii_lower(F.col("run")).alias("word")
    )


def _find_canonical_forms(vocabulary: Lookup, ratio: float) -> DataFrame:
    """Return each ``word`` with its count ``n``, neighbour count ``n_near``, canonical ``form`` and ``form_n``."""
    pairs = stage(find_one_edit_pairs(vocabulary.table))
    neighbours = pairs.selectExpr("stack(2, word, other, other, word) AS (word, other)")
    ranked = (
        vocabulary.renamed(word="other")
        .join(neighbours)
        .selectExpr("word", "struct(-n AS rank, other) AS near")
    )
    words = ranked.unionByName(vocabulary.table, allowMissingColumns=True).groupBy(
        "word"
    )
    words = words.agg(
        F.max("n").alias("n"),
        F.count("near").alias("n_near"),
        F.min("near").alias("best"),
    )
    form = F.when(-F.col("best.rank") >= F.col("n") * ratio, F.col("best"))
    return words.select(
        "word",
        "n",
        "n_near",
        form["other"].alias("form"),
        (-form["rank"]).alias("form_n"),
    )


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve each word's chain of canonical forms to its ``root`` by pointer jumping.

    Each iteration doubles the distance covered. Chains are short because counts grow geometrically along them.
    """
    words = words.withColumns(
        {"root": F.coalesce("form", "word"), "moved": F.col("form").isNotNull()}
    )
    stale_dfs = []
    while True:
        words, metrics = stage_with_metrics(words, moved=F.count_if("moved"))
        release(*stale_dfs)
        if not metrics["moved"]:
            return words
        pointers = Lookup(
            words.filter("form IS NOT NULL").selectExpr(
                "word AS root", "root AS onward"
            ),
            ["root"],
        )
        stale_dfs = [words, pointers.table]
        joined = pointers.join(words, "left")
        joined = joined.withColumns(
            {"root": F.coalesce("onward", "root"), "moved": F.col("onward").isNotNull()}
        )
        words = joined.drop("onward")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    *,
    word_col: str = "word",
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word that occurs ``n >= min_count`` times.

    Words shorter than ``min_length`` code points are excluded. Two words are neighbours if their Levenshtein
    distance in code points is 1; ``n_near`` is a word's neighbour count. Its canonical ``form`` is the most frequent
    neighbour if that neighbour occurs ``form_n >= ratio * n`` times, and null otherwise. The ``root`` is the end of
    the chain of canonical forms and identifies the group; a word with no canonical form is its own root.

    Frequency ties go to the first word in code-point order. Null and empty words are ignored, and long words are
    not truncated. Duplicate rows are each counted, other columns are not read, and empty input gives empty output.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError(
            "min_length must be at least 1, and ratio above 1 so that forms cannot go in circles"
        )
    # Filter short words after aggregating. Filtering first would make Spark evaluate the word expression twice.
    counts = occurrences.groupBy(named(word_col).alias("word")).agg(
        F.count("*").alias("n")
    )
    is_eligible = F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    vocabulary = Lookup(counts.filter(is_eligible), ["word"])
    return _resolve_root_forms(_find_canonical_forms(vocabulary, ratio)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
