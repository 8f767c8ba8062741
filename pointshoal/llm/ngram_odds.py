"""Text quality features from hashed word and character n-gram counts.

Each hash bucket stores the log-ratio of its frequencies in good and bad examples (Wang and Manning, 2012), and its
log-frequency in the good examples alone. A text's features are the means of both statistics over its words and over
its character n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.batches import to_byte_buffer, split_words, iter_text_slices

_BUCKET_BITS = 17
# Axes: n-gram type, statistic, bucket.
TABLE_SHAPE = (2, 2, 1 << _BUCKET_BITS)
N_NGRAM_FEATURES = 4
N_FOLDS = 2

_COUNTS_SHAPE = (N_FOLDS, 2, 2, 1 << _BUCKET_BITS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated bucket ids and per-text offsets, first for words and then for byte 4-grams."""
    texts = pc.ascii_lower(texts)
    vocab, word_ids, offsets = split_words(texts)
    hashes = np.fromiter(
        (xxhash.xxh32_intdigest(word.encode()) for word in vocab), np.uint32, len(vocab)
    )
    yield hashes[word_ids] >> 32 - _BUCKET_BITS, offsets

    # Pad with four spaces so that no 4-gram spans two texts and even an empty text has one.
    data, offsets = to_byte_buffer(texts)
    data = np.insert(data, np.repeat(offsets, 4), ord(" "))
    ngrams = np.ndarray(len(data) - 4, "<u4", data, strides=(1,))
    yield ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS, offsets + 4 * np.arange(
        len(offsets)
    )


def ngram_features(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Return a matrix with one row of ``N_NGRAM_FEATURES`` features per text."""
    means = [
        np.add.reduceat(statistic.take(buckets), offsets[:-1], dtype=np.float64)
        / np.diff(offsets)
        for statistics, (buckets, offsets) in zip(table, _hash_ngrams(texts))
        for statistic in statistics
    ]
    return np.column_stack(means)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(np.prod(_COUNTS_SHAPE), np.int64)
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        for ngram_type, (buckets, offsets) in enumerate(_hash_ngrams(chunk["text"])):
            fold, is_good = (
                np.repeat(chunk[name].to_numpy(), np.diff(offsets))
                for name in ("fold", "is_good")
            )
            np.add.at(
                counts,
                np.ravel_multi_index(
                    (fold, ngram_type, is_good, buckets), _COUNTS_SHAPE
                ),
                1,
            )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def build_fold_tables(examples: DataFrame) -> np.ndarray:
    """Build one n-gram table per fold of ``examples`` (``fold, good, text``), using only that fold's texts."""
    labeled = examples.select(
        "fold", "text", (F.col("good") >= 0.5).cast("int").alias("is_good")
    )
    sparse_counts = (
        labeled.mapInArrow(_count, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(_COUNTS_SHAPE)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    # Normalize by the mean bucket count, then apply add-one smoothing.
    log_bad, log_good = np.moveaxis(
        np.log1p(counts / np.maximum(counts.mean(axis=-1, keepdims=True), 1e-9)), 2, 0
    )
    return np.stack([log_good - log_bad, log_good], axis=2).astype(np.float32)
