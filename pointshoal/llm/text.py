"""Column expressions for text, and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import quoted
from pointshoal.operators.skew import Lookup

# Whitespace always means ASCII whitespace. A word is a maximal run of non-whitespace characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n", -1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text uses ``lower``, which is equivalent to ``translate`` but much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside higher-order functions."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash. A 64-bit hash would collide across the lines or vectors of a large corpus."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key from the id and text hash. As a struct, it matches even when the id is null."""
    return F.struct(
        named(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def nest_row(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unnest_row(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any original column of the same name."""
    new_cols = {name.lower(): value.alias(name) for name, value in columns.items()}
    row_cols = [
        new_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *new_cols.values())


def with_matching_key_type(docs: DataFrame, key: Column, other: DataFrame) -> DataFrame:
    """Nest ``docs`` and add ``key``, cast to the key type of ``other``. Casting in the join would add a shuffle."""
    return nest_row(docs, key=key.cast(other.schema["key"].dataType))


def join_findings(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Nest ``docs`` and join them to per-document ``results``, which must have one row per ``key``.

    Duplicate texts with different ids have different keys. Only exact duplicate rows share a key, and the join
    splits any hot keys they create.
    """
    results = Lookup(results, ["key"])
    return results.join(with_matching_key_type(docs, key, results.table), how)
