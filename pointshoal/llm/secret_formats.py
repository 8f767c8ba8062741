"""Probabilistic models of credential formats and of the other long strings in a corpus (the background).

Strings are grouped by *shape*, the set of character classes they contain. An automaton and a length distribution are
inferred for each common shape of each label. The background model is inferred the same way from the corpus's
unlabelled candidates, so frequent words, identifiers, paths and embedded files count as ordinary. These candidates
also include standalone credentials, so those that fit a labelled format are excluded before inferring the background.
"""

from __future__ import annotations

import math
import random
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.functions.sampling import lot
from pointshoal.llm.automata import CHAR_CLASSES, Automaton
from pointshoal.llm.batches import to_byte_buffer
from pointshoal.operators.ranking import top_k_per_group
from pointshoal.operators.relational import create_literal_df
from pointshoal.operators.skew import Lookup
from pointshoal.staging import scratch_scope, stage

# Labels for known non-secret strings and for unclassified strings.
ORDINARY, UNLABELLED = "ordinary", "unlabelled"
VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

# Common alphabets for randomly generated keys.
KEY_ALPHABETS = {
    "base16_upper": string.digits + "ABCDEF",
    "base36_lower": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64_url": string.digits + string.ascii_letters + "-_",
}

_SHAPE_PATTERNS = ("[0-9]", "[a-z]", "[A-Z]", "[g-zG-Z]", "[+/]", "_", "-", r"\.")
# Log-probability that a non-secret string matches none of the background shapes.
_NOVELTY_LOG_PROB = -25.0
# A format explains a candidate if its per-character log-likelihood is at most this far below that of the shape's model.
_EXPLAINED_TOLERANCE = 0.45
# Maximum ratio of standalone to labelled credentials. Matches that are more frequent than this are treated as ordinary.
_MAX_UNLABELLED_PER_LABELLED = 20

_CLASS_BIT = np.array(
    [
        sum(1 << i for i, members in enumerate(CHAR_CLASSES) if chr(c) in members)
        for c in range(128)
    ]
)
_LOG_ALPHABET_SIZE = np.log(
    [
        np.count_nonzero(_CLASS_BIT & class_mask) or 1
        for class_mask in range(1 << len(CHAR_CLASSES))
    ]
)


class _StringBatch:
    """A batch of non-empty strings of credential characters, laid out for vectorized automaton evaluation."""

    def __init__(self, values: pa.Array | Sequence[str]):
        self.data, offsets = to_byte_buffer(
            values if isinstance(values, pa.Array) else pa.array(values, pa.string())
        )
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)

    def log_likelihoods_if_random(self) -> np.ndarray:
        """Return each string's log-likelihood under a uniform distribution over the character classes it contains."""
        return (
            -self.lengths
            * _LOG_ALPHABET_SIZE[
                np.bitwise_or.reduceat(_CLASS_BIT[self.data], self.starts)
            ]
        )


@dataclass(frozen=True)
class _Pattern:
    """Flat automaton transition tables indexed by ``128 * state + byte``, plus length log-probabilities up to a limit."""

    log_chances: np.ndarray
    successors: np.ndarray
    log_lengths: np.ndarray

    @classmethod
    def infer(cls, values: Sequence[str], weight: float = 1.0) -> _Pattern:
        """Infer a pattern from example strings.

        State merging loses length information, so the length distribution is learned separately and the automaton's
        own stop probabilities are factored out.
        """
        transitions = Automaton.infer(values).steps
        log_probs = np.full((len(transitions), 128), -np.inf)
        successors = np.zeros((len(transitions), 128), np.int64)
        for state, edges in enumerate(transitions):
            log_continue_prob = math.log1p(-math.exp(edges[""][0]))
            for character in filter(None, edges):
                log_probs[state, ord(character)] = (
                    edges[character][0] - log_continue_prob
                )
                successors[state, ord(character)] = 128 * edges[character][1]

        lengths = np.array([len(value) for value in values])
        length_range = np.arange(lengths.min(), lengths.max() * 5 // 4 + 1)
        length_counts = np.bincount(lengths, minlength=length_range[-1] + 1)
        log_lengths = np.full(length_range[-1] + 2, -np.inf)
        log_lengths[length_range] = np.log(
            weight
            * (
                0.8 * length_counts[length_range] / len(values)
                + 0.2 / len(length_range)
            )
        )
        return cls(log_probs.ravel(), successors.ravel(), log_lengths)

    def log_likelihoods(self, batch: _StringBatch) -> np.ndarray:
        log_probs = self.log_lengths.take(batch.lengths, mode="clip")
        active_indices = np.flatnonzero(log_probs > -np.inf)
        states = np.zeros_like(active_indices)
        for position in range(batch.lengths[active_indices].max(initial=0)):
            transition_indices = (
                states + batch.data[batch.starts[active_indices] + position]
            )
            log_probs[active_indices] += self.log_chances[transition_indices]
            has_next = batch.lengths[active_indices] > position + 1
            active_indices = active_indices[has_next]
            states = self.successors[transition_indices[has_next]]
        return log_probs


def _best_log_likelihood(
    patterns: Sequence[_Pattern], batch: _StringBatch
) -> np.ndarray:
    """Return each string's maximum log-likelihood across ``patterns``."""
    neg_inf = np.full(len(batch.lengths), -np.inf)
    return np.maximum.reduce(
        [neg_inf, *(pattern.log_likelihoods(batch) for pattern in patterns)]
    )


@dataclass(frozen=True)
class SecretFormats:
    """Patterns for each credential format and the background, plus the credentials' alphabet and minimum length."""

    formats: Mapping[str, Sequence[_Pattern]]
    background: Sequence[_Pattern]
    alphabet: str
    least_length: int

    def scores(self, values: pa.Array | Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's best format and log-likelihood ratio to the background, or None and -inf if none fits."""
        batch = _StringBatch(values)
        format_scores = np.array(
            [
                _best_log_likelihood(patterns, batch)
                for patterns in [(), *self.formats.values()]
            ]
        )
        background_scores = np.maximum(
            _best_log_likelihood(self.background, batch),
            batch.log_likelihoods_if_random() + _NOVELTY_LOG_PROB,
        )
        return (
            np.array([None, *self.formats])[format_scores.argmax(axis=0)],
            format_scores.max(axis=0) - background_scores,
        )

    def score(self, value: str) -> tuple[str | None, float]:
        (label,), (score,) = self.scores([value])
        return label, float(score)


def generate_random_keys(spark: SparkSession, keys_per_alphabet: int = 60) -> DataFrame:
    """Generate ``label, value`` rows of synthetic keys for each of the ``KEY_ALPHABETS``.

    Formats learned from these keys outscore the background only for shapes that are rare in the corpus.
    """
    rng = random.Random(0)
    keys = [
        (label, "".join(rng.choices(alphabet, k=rng.randint(20, 48))))
        for label, alphabet in KEY_ALPHABETS.items()
        for _ in range(keys_per_alphabet)
    ]
    return create_literal_df(spark, "label string, value string", keys)


@dataclass(frozen=True)
class _ShapeSample:
    """A sample of the ``count`` distinct values that share a label and shape."""

    values: list[str]
    count: float


def _sample_by_shape(
    examples_df: DataFrame, max_examples: int, max_shapes: int, max_length: int
) -> dict[str, list[_ShapeSample]]:
    value = F.col("value")
    distinct_df = (
        examples_df.select("label", F.rtrim("value", F.lit("=")).alias("value"))
        .dropna()
        .distinct()
    )
    shape = sum(
        value.rlike(pattern).cast("int") * (1 << i)
        for i, pattern in enumerate(_SHAPE_PATTERNS)
    )
    shape = F.when(value.rlike(rf"\A{VALUE_CHAR_PATTERN}{{1,{max_length}}}\z"), shape)
    with scratch_scope(examples_df.sparkSession):
        with_shape_df = stage(distinct_df.withColumn("shape", shape)).dropna()
        shape_counts_df = with_shape_df.groupBy("label", "shape").count()
        top_shapes_df = top_k_per_group(
            shape_counts_df, ["label"], [F.desc("count"), "shape"], max_shapes
        )
        with_counts_df = (
            Lookup(top_shapes_df, ["label", "shape"])
            .join(with_shape_df)
            .withColumn("draw", lot("value"))
        )
        sampled_groups = with_counts_df.filter(
            F.col("draw") * F.col("count") <= max_examples
        ).groupBy("label", "shape", "count")
        values_agg = F.slice(
            F.sort_array(F.collect_list(F.struct("draw", "value")))["value"],
            1,
            max_examples,
        )
        samples = defaultdict(list)
        for label, _, count, sampled_values in sorted(
            sampled_groups.agg(values_agg).collect()
        ):
            samples[label].append(_ShapeSample(sampled_values, count))
        return samples


def _infer_patterns(
    samples: Sequence[_ShapeSample], min_examples: int
) -> list[_Pattern]:
    total = sum(sample.count for sample in samples)
    return [
        _Pattern.infer(sample.values, sample.count / total)
        for sample in samples
        if len(sample.values) >= min_examples
    ]


def _exclude_likely_credentials(
    sample: _ShapeSample, labelled_patterns: Sequence[_Pattern], n_labelled: float
) -> _ShapeSample:
    """Remove likely credentials from one shape's sample of unlabelled candidates."""
    batch = _StringBatch(sample.values)
    shape_scores = _Pattern.infer(sample.values).log_likelihoods(batch)
    is_explained = (
        _best_log_likelihood(labelled_patterns, batch)
        >= shape_scores - _EXPLAINED_TOLERANCE * batch.lengths
    )
    if is_explained.mean() * sample.count > _MAX_UNLABELLED_PER_LABELLED * n_labelled:
        return sample
    # Drop the whole shape if it is mostly credentials, or the background would learn their format from the remainder.
    keep_mask = ~is_explained & (is_explained.mean() < 0.9)
    return _ShapeSample(
        list(compress(sample.values, keep_mask)), keep_mask.mean() * sample.count
    )


def learn_formats(
    examples_df: DataFrame,
    max_examples: int = 1000,
    min_examples: int = 8,
    max_length: int = 256,
    max_shapes: int = 16,
) -> SecretFormats:
    """Infer credential formats from ``label, value`` rows, and the background from ``ordinary`` and ``unlabelled`` rows.

    All distinct values of up to ``max_length`` credential characters are counted. For each of a label's ``max_shapes``
    most common shapes, a pattern is inferred from a random sample of at most ``max_examples`` values. Shapes with
    fewer than ``min_examples`` values get no pattern of their own. Nulls and ``=`` padding are ignored.
    """
    samples = _sample_by_shape(examples_df, max_examples, max_shapes, max_length)
    background_samples = samples.pop(ORDINARY, [])
    unlabelled_samples = samples.pop(UNLABELLED, [])
    formats, credentials = {}, []
    for label, label_samples in samples.items():
        pooled_values = [value for sample in label_samples for value in sample.values]
        if len(pooled_values) >= min_examples:
            shape_patterns = (
                _infer_patterns(label_samples, min_examples)
                if len(label_samples) > 1 and label not in KEY_ALPHABETS
                else []
            )
            formats[label] = [_Pattern.infer(pooled_values), *shape_patterns]
            credentials += pooled_values

    observed_labels = [label for label in formats if label not in KEY_ALPHABETS]
    labelled_patterns = [
        pattern for label in observed_labels for pattern in formats[label]
    ]
    n_labelled = sum(
        sample.count for label in observed_labels for sample in samples[label]
    )
    background_samples += [
        _exclude_likely_credentials(sample, labelled_patterns, n_labelled)
        for sample in unlabelled_samples
    ]
    alphabet = "".join(
        sorted(set(string.ascii_letters + string.digits).union(*credentials) - {"="})
    )
    return SecretFormats(
        formats,
        _infer_patterns(background_samples, min_examples),
        alphabet,
        min(map(len, credentials), default=1),
    )
