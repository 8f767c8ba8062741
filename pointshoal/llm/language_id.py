"""Language identification that combines a document's text, markup and URL.

Three signals are multiplied: the likelihood of the text under a byte trigram model, the likelihood of the declared
language, and a prior from the URL, smoothed hierarchically from TLD to domain to host. The reliability of declared
languages and the prior for each TLD and host are estimated from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.sampling import lot
from pointshoal.llm.batches import map_texts
from pointshoal.llm.priors import elementwise_sum, group_keys, with_priors
from pointshoal.llm.text import let, named, unnest_row, text_or_empty
from pointshoal.llm.web import extract_domain, extract_tld
from pointshoal.staging import stage

# A model has one weight per language and hashed trigram, which bounds how much data is collected and broadcast.
N_TRIGRAMS = 1 << 16
MAX_LANGUAGES = 256
# Pseudocounts of correct and incorrect declarations per language, added to the counts from the corpus.
_DECLARED_RIGHTLY, _DECLARED_WRONGLY = 9.0, 1.0

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Hash the byte trigram centered on each letter, deduplicating so that repetition does not inflate confidence."""
    letters = np.frombuffer(
        b" " + text.translate(_LETTER_TRANSLATION_TABLE) + b" ", np.uint8
    ).astype(np.uint32)
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[letters[1:-1] != 32]
    hashed = np.sort(codes * np.uint32(0x9E3779B1) >> 16)
    return np.concatenate([hashed[:1], hashed[1:][hashed[1:] != hashed[:-1]]])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            if language not in counts:
                counts[language] = np.zeros(N_TRIGRAMS, np.int32)
            counts[language][_hash_trigrams(text.as_py())] += 1
    for language, trigram_counts in counts.items():
        nonzero_idx = np.flatnonzero(trigram_counts)
        yield pa.record_batch(
            {
                "cell": language * N_TRIGRAMS + nonzero_idx,
                "n": trigram_counts[nonzero_idx],
            }
        )


def _language_index(languages: Sequence[str], language: Column) -> Column:
    """Return the zero-based index of ``language`` in ``languages``, or null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(languages)), F.lit(list(range(len(languages))))),
        language,
    )


def _softmax(log_weights: Column) -> Column:
    """Convert an array of log weights to probabilities that sum to 1."""

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: F.transform(
                weights, lambda weight: weight / denominator
            ),
        )

    def shifted_exp(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )

    return let(let(log_weights, shifted_exp), normalize)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes on byte trigrams. ``log_chances`` holds log probabilities, indexed by language and trigram."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 2000,
        *,
        text_col: str = "text",
        language_col: str = "lang",
    ) -> LanguageModel:
        """Fit the model on a random sample of up to about ``max_examples`` distinct texts per language.

        Rows with a null language are ignored. If no rows remain, the only language is ``und`` (undetermined).
        """
        rows = docs.select(
            named(language_col).alias("tag"),
            text_or_empty(text_col).cast("binary").alias("text"),
        )
        doc_counts = dict(
            rows.dropna(subset="tag")
            .groupBy("tag")
            .count()
            .orderBy("tag")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_col} names more than {MAX_LANGUAGES} languages"
            )
        if not doc_counts:
            return cls(("und",), np.zeros((1, N_TRIGRAMS), np.float32))
        rows = rows.select(
            _language_index(list(doc_counts), F.col("tag")).alias("language"), "text"
        )
        sample = rows.filter(
            lot("text") * F.lit(list(doc_counts.values()))[F.col("language")]
            <= max_examples
        ).distinct()
        sparse_counts = (
            sample.mapInArrow(_count_trigrams, "cell long, n int")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
        )
        sparse_counts = sparse_counts.toArrow()
        counts = np.zeros((len(doc_counts), N_TRIGRAMS), np.float32)
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()

        # Smooth each language with the mean of all languages, so an unseen trigram does not favour any of them.
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            tuple(doc_counts),
            np.log(
                0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + np.float32(1e-7)
            ),
        )

    def log_likelihoods(self, docs: DataFrame, text: Column) -> Column:
        """Return one log-likelihood per language for a non-null text column of ``docs``.

        Scores are divided by 3 because each byte appears in three trigrams.
        """
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(self.log_chances)

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            trigrams_per_text = map(
                _hash_trigrams, texts.cast(pa.large_binary()).to_pylist()
            )
            return [
                broadcast_log_probs.value.take(trigrams, axis=1).sum(
                    axis=1, dtype=np.float64
                )
                / 3
                for trigrams in trigrams_per_text
            ]

        return map_texts(score_texts, "array<double>", text)


def _declaration_log_likelihoods(
    rows: DataFrame, n_languages: int
) -> list[list[float]]:
    """Return a matrix whose entry ``[d][l]`` is the log probability that a text in language ``l`` is declared as ``d``."""
    counts = np.full(
        (n_languages, n_languages), _DECLARED_WRONGLY / max(n_languages - 1, 1)
    )
    np.fill_diagonal(counts, _DECLARED_RIGHTLY)
    observed_counts = (
        rows.dropna(subset="declared")
        .groupBy("declared")
        .agg(elementwise_sum("testimony", n_languages))
    )
    for declared, sums in observed_counts.collect():
        counts[declared] += sums
    return np.log(counts / counts.sum(axis=0)).tolist()


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    declared: Column | None = None,
    host: Column | None = None,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and ``language, confidence, text_language`` for every row.

    ``declared`` is the language declared in the markup and ``host`` is the URL's host; see ``web``. ``confidence``
    is the posterior probability of ``language``, and ``text_language`` is the prediction from the text alone.

    Texts are not truncated. A text that is null or has no letters gets a null ``text_language`` and is classified
    from the other signals. A null host, or a declared language that is null or unknown to the model, is ignored.
    Ties go to the first language in code point order. Duplicate rows each count towards their host's prior. Columns
    not in ``keep`` are dropped, and those with the same name as an added column are replaced. Empty input returns
    an empty result.
    """
    declared, host = (
        F.lit(None).cast("string") if column is None else column
        for column in (declared, host)
    )
    languages = F.lit(list(model.languages))
    levels = [extract_tld(host), extract_domain(host), host]
    rows = docs.select(
        F.struct(*map(named, keep)).alias("row"),
        group_keys(levels).alias("groups"),
        _language_index(model.languages, declared).alias("declared"),
        model.log_likelihoods(docs, text_or_empty(text_col)).alias("from_text"),
    )
    rows = stage(rows.withColumn("evidence", _softmax(F.col("from_text"))))

    # Only the probability in excess of the least likely language counts for or against a declaration.
    excess_probs = let(
        F.array_min("evidence"),
        lambda min_prob: F.transform("evidence", lambda prob: prob - min_prob),
    )
    declaration_matrix = _declaration_log_likelihoods(
        rows.withColumn("testimony", excess_probs), len(model.languages)
    )
    markup_log_likelihood = F.coalesce(
        F.get(F.lit(declaration_matrix), "declared"),
        F.lit([0.0] * len(model.languages)),
    )
    log_likelihood = F.zip_with("from_text", markup_log_likelihood, lambda x, y: x + y)
    posterior = _softmax(
        F.zip_with(log_likelihood, "prior", lambda score, prior: score + F.log(prior))
    )
    scored = with_priors(rows, len(levels), len(model.languages)).withColumn(
        "posterior", posterior
    )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )

    return unnest_row(
        scored,
        language=argmax_language("posterior"),
        confidence=F.array_max("posterior"),
        text_language=F.when(
            F.array_min("from_text") < 0, argmax_language("from_text")
        ),
    )
