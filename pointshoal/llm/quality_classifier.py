"""Score document quality by combining a text classifier with a site-level prior.

A logistic regression maps character frequencies, surface statistics, words and character n-grams to a likelihood
ratio. The prior is estimated from the other documents in the same host and path section, so a borderline page is
kept on a high-quality site and dropped on a low-quality one.
"""

from __future__ import annotations

import math
import operator
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.sampling import lot
from pointshoal.llm.batches import as_matrix, map_texts
from pointshoal.llm.ngram_odds import (
    N_FOLDS,
    N_NGRAM_FEATURES,
    TABLE_SHAPE,
    build_fold_tables,
    ngram_features,
)
from pointshoal.llm.priors import group_keys, with_priors
from pointshoal.llm.text import WORD_PATTERN, named, unnest_row, text_or_empty
from pointshoal.operators.relational import repartition_for_fanout, union_all
from pointshoal.staging import release, stage

N_FEATURES = 129 + 6 + N_NGRAM_FEATURES
# Log-likelihood ratios are clipped to this magnitude. A text without words gets -MAX_EVIDENCE.
MAX_EVIDENCE = 30.0
_NEWTON_STEPS = 50
# Fraction of good examples copied with scrambled letters as synthetic negatives, since labels rarely cover gibberish.
_SCRAMBLED_SHARE = 0.25


def _extract_surface_features(text: bytes) -> np.ndarray:
    """Return square-root byte frequencies (non-ASCII pooled), length and repetition features, and a bias term."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_words = max(len(words), 1)
    text_stats = (
        math.log(n_words) / 10,
        math.log1p(len(text) / n_words) / 3,
        len(set(words)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        1 - len(set(lines)) / max(len(lines), 1),
        1.0,
    )
    return np.concatenate(
        [
            np.sqrt(np.append(counts[:128], counts[128:].sum()) / max(len(text), 1)),
            text_stats,
        ]
    )


def _build_feature_matrix(texts: pa.Array, ngram_table: np.ndarray) -> np.ndarray:
    surface_features = [
        _extract_surface_features(text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.hstack([surface_features, ngram_features(texts, ngram_table)])


def _scramble_words(text: str) -> str:
    rng = random.Random(text)
    return re.sub(
        r"\w+",
        lambda match: "".join(sorted(match[0], key=lambda _: rng.random())),
        text,
    )


def _with_scrambled_copies(examples: DataFrame) -> DataFrame:
    originals = examples.filter((F.col("good") == 1) & (lot("draw") < _SCRAMBLED_SHARE))
    scrambled = map_texts(
        lambda texts: [_scramble_words(text) for text in texts.to_pylist()],
        "string",
        F.col("text"),
    )
    return examples.unionByName(
        originals.withColumns({"good": F.lit(0.0), "text": scrambled})
    )


def _out_of_fold_features(examples: DataFrame, tables: np.ndarray) -> pa.Table:
    """Compute each example's features with the n-gram table of another fold to avoid target leakage."""

    def featurize_fold(fold: int) -> DataFrame:
        table = tables[fold - 1]
        features = map_texts(
            lambda texts: list(_build_feature_matrix(texts, table)),
            "array<double>",
            F.col("text"),
        )
        return examples.filter(F.col("fold") == fold).select(
            "draw", "good", features.alias("features")
        )

    return (
        union_all(map(featurize_fold, range(N_FOLDS)))
        .toArrow()
        .sort_by([("draw", "ascending"), ("good", "ascending")])
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, offset: float, ridge: float
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        logits = features @ weights + offset
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -(features @ weights + offset)))
        gradient = features.T @ (probs - targets) + ridge * weights
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features
            + ridge * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model that maps text features to the log-likelihood ratio of good to bad quality."""

    weights: np.ndarray
    ngram_table: np.ndarray = field(
        default_factory=lambda: np.zeros(TABLE_SHAPE, np.float32)
    )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        ridge: float = 0.05,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> QualityClassifier:
        """Fit on a random sample of at most ``max_examples`` labeled documents; 1 is good and 0 is bad.

        Multiple labels for one id are averaged. Null labels, null ids and labels with no matching document are
        ignored. If there are no training examples, all weights are zero.
        """
        labels = labels.select(
            named(id_col).alias("id"), named(label_col).cast("double").alias("good")
        ).dropna()
        sample = labels.withColumn("draw", lot("id")).filter(
            F.col("draw") * labels.count() <= max_examples
        )
        mean_labels = (
            sample.groupBy("id", "draw")
            .agg(F.avg("good").alias("good"))
            .orderBy("draw")
            .limit(max_examples)
        )
        texts = docs.select(
            named(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        sample = (
            texts.join(F.broadcast(mean_labels), "id")
            .groupBy("draw", "good")
            .agg(F.min("text").alias("text"))
        )
        sample = stage(
            repartition_for_fanout(sample, "draw").withColumn(
                "fold", F.pmod(F.hash("draw"), F.lit(N_FOLDS))
            )
        )
        examples = _with_scrambled_copies(sample)
        ngram_tables = build_fold_tables(examples)
        train_data = _out_of_fold_features(examples, ngram_tables)
        release(sample)
        if not train_data.num_rows:
            return cls(np.zeros(N_FEATURES))
        targets = train_data["good"].to_numpy()
        prior_log_odds = math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
        weights = _fit_logistic_regression(
            as_matrix(train_data["features"].combine_chunks()),
            targets,
            prior_log_odds,
            ridge,
        )
        return cls(weights, ngram_tables.mean(axis=0))

    def evidence(self, text: Column) -> Column:
        """Return the log-likelihood ratio for a non-null text column."""
        weights = self.weights
        ngram_table = self.ngram_table

        def score_batch(texts: pa.Array) -> np.ndarray:
            return np.clip(
                _build_feature_matrix(texts, ngram_table) @ weights,
                -MAX_EVIDENCE,
                MAX_EVIDENCE,
            )

        return F.when(
            text.rlike(WORD_PATTERN), map_texts(score_batch, "double", text)
        ).otherwise(-MAX_EVIDENCE)


def _posterior(evidence: Column, prior: Column) -> Column:
    unnormalized = prior * F.exp(evidence)
    return unnormalized / (unnormalized + 1 - prior)


def _estimate_corpus_prior(scored: DataFrame) -> float:
    """Estimate the fraction of good documents by expectation-maximization on a histogram of the evidence."""
    histogram = scored.groupBy(F.round("text_evidence", 1)).count().collect()
    evidence, counts = np.array(sorted(histogram), dtype=float).reshape(-1, 2).T
    prior = 0.5
    for _ in range(200):
        unnormalized = prior * np.exp(evidence)
        prior = (counts @ (unnormalized / (unnormalized + 1 - prior)) + 1) / (
            counts.sum() + 2
        )
    return float(prior)


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    levels: Sequence[Column] = (),
    min_quality: float = 0.5,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns plus ``text_evidence, site_prior, quality, kept`` for every row.

    ``levels`` are the nested grouping columns, outermost first, such as ``extract_host`` and ``extract_path_section``
    of the URL. ``site_prior`` is the probability that a document is good given the other documents in its groups,
    ``quality`` is the posterior after including its own ``text_evidence``, and ``kept`` is true if ``quality`` is at
    least ``min_quality``.

    Texts are not truncated. A null or blank text scores as bad regardless of its site. A null level is skipped.
    Duplicate rows each count towards their site's prior and get equal scores. Columns not in ``keep`` are dropped,
    and those that share a name with an output column are overwritten. Empty input returns an empty result.
    """
    scored = stage(
        docs.select(
            F.struct(*map(named, keep)).alias("row"),
            group_keys(levels).alias("groups"),
            classifier.evidence(text_or_empty(text_col)).alias("text_evidence"),
        )
    )
    text_prob = _posterior(
        F.col("text_evidence"), F.lit(_estimate_corpus_prior(scored))
    )
    df = with_priors(
        scored.withColumn("evidence", F.array(text_prob, 1 - text_prob)),
        len(levels),
        n_classes=2,
    )
    quality = _posterior(F.col("text_evidence"), F.col("prior")[0])
    return unnest_row(
        df,
        text_evidence=F.col("text_evidence"),
        site_prior=F.col("prior")[0],
        quality=quality,
        kept=quality >= min_quality,
    )
