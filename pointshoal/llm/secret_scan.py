"""Detect credentials in text using fixed patterns and formats learned from labelled credentials.

Fixed-pattern matches provide the labelled training data for ``secret_formats``. A candidate is any run of characters
from the learned alphabet that meets the minimum credential length. Candidates are scored by the log-likelihood ratio
of the best format to the background, which detects keys that appear without a recognizable keyword or prefix.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.batches import (
    map_texts,
    to_byte_buffer,
    is_utf8_char_start,
    iter_text_slices,
)
from pointshoal.llm.secret_formats import (
    UNLABELLED,
    VALUE_CHAR_PATTERN,
    SecretFormats,
    learn_formats,
    generate_random_keys,
)
from pointshoal.llm.text import nest_row, unnest_row, text_or_empty

LEARNED_KIND = "learned"

# Fixed patterns: a value assigned to a secret keyword, an access key id, and a long hexadecimal string.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({_SECRET_KEYWORDS})["']?\x20*[:=]\x20*["']?({VALUE_CHAR_PATTERN}+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_STANDALONE_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_ANY_STANDALONE_PATTERN = "|".join(
    pattern.pattern for pattern in _STANDALONE_PATTERNS.values()
)
_FULL_ALPHABET = string.ascii_letters + string.digits + "+/_.-"

_IDENTIFIER_PART_PATTERN = re.compile(
    r"[A-Z][a-z]+|[a-z]{2,}|[A-Z]{2,}|[0-9]{1,8}(?![0-9A-Za-z])|[+/_.-]"
)
_NO_VOWEL_PATTERN = re.compile("[b-df-hj-np-tv-xz]+", re.IGNORECASE)
# Precedes the base64 payload of a data URI.
_DATA_URI_MARKER = ";base64,"
_PADDING_PATTERN = re.compile("(==?(?![A-Za-z0-9=]))?")

# (kind, start, end, credential value)
_Match = tuple[str, int, int, str]
# (kind, start, end, format, score)
_Span = tuple[str, int, int, str | None, float | None]


def _find_fixed_matches(texts: pa.Array) -> Iterator[tuple[int, _Match]]:
    """Yield ``(text index, match)`` for each fixed-pattern match. An Arrow regex prefilter skips most texts."""
    has_keyword = pc.match_substring_regex(texts, _SECRET_KEYWORDS, ignore_case=True)
    for i in pc.indices_nonzero(
        pc.or_(has_keyword, pc.match_substring_regex(texts, _ANY_STANDALONE_PATTERN))
    ).to_pylist():
        text = texts[i].as_py()
        assignments = (
            match
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        )
        yield from ((i, ("assign", *match.span(), match[2])) for match in assignments)
        for kind, pattern in _STANDALONE_PATTERNS.items():
            yield from (
                (i, (kind, *match.span(), match[0])) for match in pattern.finditer(text)
            )


def _extract_candidates(
    texts: pa.Array, alphabet: str, min_length: int
) -> pa.RecordBatch:
    """Return ``text, start, end, value`` for each run of at least ``min_length`` characters from ``alphabet``.

    ``text`` is the index into ``texts``. A dot is included only in the interior of a run.
    """
    data, offsets = to_byte_buffer(texts)
    data, offsets = np.insert(data, offsets, 0), offsets + np.arange(
        1, len(offsets) + 1
    )
    in_run = np.isin(np.arange(256), list(alphabet.replace(".", "").encode())).take(
        data
    )
    if "." in alphabet:
        in_run[1:-1] |= (data[1:-1] == ord(".")) & in_run[:-2] & in_run[2:]
    runs = np.flatnonzero(in_run[1:] != in_run[:-1]).reshape(-1, 2) + 1
    runs = runs[runs[:, 1] - runs[:, 0] >= min_length]

    buffers = [None, pa.py_buffer(np.append(runs, len(data))), pa.py_buffer(data)]
    values = pa.Array.from_buffers(pa.large_string(), runs.size, buffers).take(
        np.arange(0, runs.size, 2)
    )
    text_indices = np.searchsorted(offsets, runs[:, 0], "right") - 1
    continuation_offsets = np.flatnonzero(~is_utf8_char_start(data))
    text_start, start, end = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in (offsets[text_indices], *runs.T)
    )
    return pa.record_batch(
        {
            "text": text_indices,
            "start": start - text_start,
            "end": end - text_start,
            "value": values,
        }
    )


def _looks_like_identifier(value: str) -> bool:
    """Check whether ``value`` looks like a code identifier or path.

    These are treated as non-secret even if the corpus has too few of them for the background model to learn.
    """
    parts = _IDENTIFIER_PART_PATTERN.findall(value)
    return "".join(parts) == value and not any(map(_NO_VOWEL_PATTERN.fullmatch, parts))


def _find_learned_spans(
    texts: pa.Array, formats: SecretFormats, min_score: float
) -> Iterator[tuple[int, _Span]]:
    candidates = _extract_candidates(texts, formats.alphabet, formats.least_length)
    dict_encoded = pc.dictionary_encode(candidates["value"])
    labels, scores = (
        column[dict_encoded.indices.to_numpy()]
        for column in formats.scores(dict_encoded.dictionary)
    )
    match_indices = np.flatnonzero(scores >= min_score)
    matches = candidates.take(match_indices).to_pydict()
    text_by_index = {i: texts[i].as_py() for i in set(matches["text"])}
    for i, start, end, value, label, score in zip(
        *matches.values(), labels[match_indices], scores[match_indices].tolist()
    ):
        if not (
            _looks_like_identifier(value)
            or text_by_index[i].endswith(_DATA_URI_MARKER, 0, start)
        ):
            yield i, (
                LEARNED_KIND,
                start,
                _PADDING_PATTERN.match(text_by_index[i], end).end(),
                label,
                score,
            )


def _drop_nested_spans(spans: list[_Span]) -> Iterator[_Span]:
    """Yield spans sorted by start position, dropping learned spans that are contained in another span."""
    max_end = 0
    for span in sorted(spans, key=itemgetter(1)):
        if span[0] != LEARNED_KIND or span[2] > max_end:
            max_end = max(max_end, span[2])
            yield span


def extract_labelled_strings(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Return ``label, value`` rows: fixed-pattern matches labelled by kind, and all candidates as ``unlabelled``."""

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            labelled = [
                {"label": kind, "value": value}
                for _, (kind, _, _, value) in _find_fixed_matches(texts)
            ]
            candidates = pc.unique(
                _extract_candidates(texts, _FULL_ALPHABET, _MIN_ASSIGNED_LENGTH)[
                    "value"
                ]
            ).cast(pa.string())
            unlabelled = pa.record_batch(
                {"label": pa.repeat(UNLABELLED, len(candidates)), "value": candidates}
            )
            yield pa.concat_batches(
                [pa.RecordBatch.from_pylist(labelled, unlabelled.schema), unlabelled]
            )

    return docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        extract_examples, "label string, value string"
    )


def scan_secrets(
    docs: DataFrame,
    formats: SecretFormats | None = None,
    min_score: float = 15.0,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column of ``kind, start, end, format, score`` spans, sorted by start and then kind.

    Positions are zero-based code point offsets with an exclusive end. The kinds ``assign`` (keyword and value),
    ``access`` and ``hex`` are the leftmost non-overlapping matches of each fixed pattern, and are always reported.
    The kind ``learned`` marks any other candidate with a ``score`` of at least ``min_score``, unless it looks like an
    identifier or is the payload of a ``data:`` URI. If ``formats`` is not given, it is learned from the output of
    ``extract_labelled_strings`` and ``generate_random_keys``.

    Null or empty text has no spans, long texts are never truncated, and duplicate rows get the same spans. Other
    columns pass through unless named ``secrets``. Empty input produces empty output.
    """
    formats = formats or learn_formats(
        extract_labelled_strings(docs, text_col=text_col).union(
            generate_random_keys(docs.sparkSession)
        )
    )

    def scan_batch(texts: pa.Array) -> list[list[_Span]]:
        spans = [[] for _ in range(len(texts))]
        fixed_matches = list(_find_fixed_matches(texts))
        labels, scores = formats.scores(
            [value.rstrip("=") or value for _, (*_, value) in fixed_matches]
        )
        for (i, (kind, start, end, _)), label, score in zip(
            fixed_matches, labels, scores.tolist()
        ):
            spans[i].append((kind, start, end, label, label and score))
        for i, span in _find_learned_spans(texts, formats, min_score):
            spans[i].append(span)
        return [list(_drop_nested_spans(text_spans)) for text_spans in spans]

    spans_schema = "array<struct<kind: string, start: long, end: long, format: string, score: double>>"
    return unnest_row(
        nest_row(docs, text=text_or_empty(text_col)),
        secrets=map_texts(scan_batch, spans_schema, F.col("text")),
    )
