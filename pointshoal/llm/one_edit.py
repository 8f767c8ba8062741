"""Exact self-join of words at edit distance 1, using asymmetric q-chunk signatures (Qin et al., 2011).

In a matching pair, the word of shorter or equal length is split into two disjoint halves, its *chunks*. One edit
changes at most one chunk, so the other word contains the unchanged chunk as a *gram*, either at the same position
or shifted by one after an insertion. Candidates come from an equi-join of chunks with positional grams, and each is
then verified. Grams further from a chunk's position cannot match and are never generated.

Many words may share a half, such as a common stem or suffix, which skews the buckets. Oversized buckets are not
compared pairwise. Removing the shared half leaves *remainders* (``rest``) that are still one edit apart, so the same
scheme is applied recursively until the buckets are small. Each level halves the remainders, and words that share all
but one code point already match.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.operators.relational import (
    disable_broadcast,
    repartition_for_fanout,
    union_all,
)
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage, staged_count

# A bucket with more chunks and grams than this is split again.
BUCKET_ROWS = 256
# Spark's levenshtein takes quadratic time, so longer words compare their suffixes after the first mismatch instead.
_MAX_SHORT_WORD_LENGTH = 256

# Each word emits its chunks, grams to match words of equal length, and grams to match words one code point shorter.
_ROLES_SQL = """
    inline(array(
        named_struct('is_chunk', true, 'extra', 0),
        named_struct('is_chunk', false, 'extra', 0),
        named_struct('is_chunk', false, 'extra', 1)
    ))
"""
_FIRST_DIFFERENCE_SQL = "array_position(zip_with(split(word, ''), split(other, ''), (a, b) -> a <=> b), false)"
_IS_ONE_EDIT_SQL = f"""
    CASE WHEN length(other) <= {_MAX_SHORT_WORD_LENGTH} THEN levenshtein(word, other, 1) = 1
    ELSE length(other) - length(word) = extra AND exists(
        array(int({_FIRST_DIFFERENCE_SQL})), at -> substring(word, at + 1 - extra) = substring(other, at + 1)
    ) END
"""


def _generate_signatures(rows: DataFrame) -> DataFrame:
    """Extract the two chunks of each ``rest``, or the grams that start within ``extra`` of a chunk's position.

    ``bucket`` is a hash of all substrings extracted from the word so far. A hash collision only adds candidates.
    """
    sized = rows.withColumn("size", F.length("rest") - F.col("extra")).withColumn(
        "half", F.expr("int(size div 2)")
    )
    halves = sized.selectExpr(
        "*", "stack(2, 0, 0, half, 1, half, size - half) AS (chunk, position, q)"
    )
    shifted = halves.withColumn(
        "position", F.expr("explode(sequence(position, position + extra))")
    )
    return shifted.selectExpr(
        "word",
        "is_chunk",
        "extra",
        "xxhash64(bucket, chunk, substring(rest, position + 1, q)) AS bucket",
        "concat(left(rest, position), substring(rest, position + q + 1)) AS rest",
    )


def _bounded_buckets(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield, for each recursion level, the signatures whose buckets need no further splitting."""
    while True:
        rows = _generate_signatures(rows)
        buckets = rows.filter("length(rest) - extra > 1").groupBy("bucket")
        bucket_sizes = buckets.agg(
            F.count("*").alias("n_rows"), F.bool_or("is_chunk").alias("has_chunk")
        )
        oversized = Lookup(
            bucket_sizes.filter(F.col("n_rows") > BUCKET_ROWS).drop("n_rows"),
            ["bucket"],
        )
        if not oversized.n_rows:
            yield rows
            return
        yield oversized.join(rows, "left_anti")
        rows = stage(oversized.where("has_chunk").join(rows, "left_semi").distinct())
        if not staged_count(rows):
            return


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return one ``word, other`` row per pair of distinct, non-empty ``word`` values at edit distance 1.

    An edit inserts, deletes or substitutes one code point. ``other`` is the longer word, or the lexicographically
    greater one if the lengths are equal. ``words`` is scanned more than once, so stage it if it is expensive to
    compute.
    """
    rows = repartition_for_fanout(words.select("word"), "word").selectExpr(
        "word", "word AS rest", _ROLES_SQL
    )
    rows = rows.withColumn("bucket", F.xxhash64(F.length("word") - F.col("extra")))
    signatures = union_all(_bounded_buckets(rows))
    chunks = signatures.filter("is_chunk").select("bucket", "word")
    grams = signatures.filter("NOT is_chunk").selectExpr(
        "bucket", "extra", "word AS other"
    )
    chunks, grams = (
        disable_broadcast(repartition_for_fanout(side, "bucket"))
        for side in (chunks, grams)
    )
    matches = grams.join(chunks, "bucket").filter(
        f"(extra = 1 OR word < other) AND {_IS_ONE_EDIT_SQL}"
    )
    return matches.select("word", "other").distinct()
