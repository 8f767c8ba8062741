"""Shingle sets (hashed word n-grams) and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from pointshoal.llm.batches import map_texts, split_words

# Two signatures match at any given position with probability equal to the Jaccard similarity of their sets.
SIGNATURE_LENGTH = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MINHASH_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(SIGNATURE_LENGTH)],
    np.uint32,
)
_CHUNK_SHINGLES = 1024


def _shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit n-gram hashes. Texts under ``n`` words give one shorter n-gram."""
    vocab, word_indices, offsets = split_words(pc.utf8_lower(texts))
    word_hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(word.encode()) for word in vocab),
        np.uint64,
        len(vocab),
    )
    # Zero-pad each text so that its sliding windows do not extend into the next text.
    padded = np.insert(word_hashes[word_indices], np.repeat(offsets[1:], n - 1), 0)
    ngram_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for i in range(n):
        ngram_hashes ^= padded[i : i + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    starts = offsets[:-1] + np.arange(len(texts)) * (n - 1)
    for start, count in zip(
        starts.tolist(), np.maximum(np.diff(offsets) - n + 1, 1).tolist()
    ):
        sorted_hashes = np.sort(ngram_hashes[start : start + count].view(np.int64))
        yield sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]


def _summarize_shingles(shingles: np.ndarray) -> tuple[bytes, int, np.ndarray, int]:
    hashes32 = shingles.astype(np.uint32)
    chunks = (
        hashes32[start : start + _CHUNK_SHINGLES]
        for start in range(0, len(hashes32), _CHUNK_SHINGLES)
    )
    min_hashes = np.minimum.reduce(
        [(_MINHASH_PERMUTATIONS * chunk).min(axis=1) for chunk in chunks]
    )
    signature = (min_hashes * _HASH_MULTIPLIER >> np.uint64(48)).astype(np.int16)
    sketch = int(np.packbits(signature[:64] < 0).view(np.int64)[0])
    return xxhash.xxh3_128_digest(shingles), len(shingles), signature, sketch


def shingle_set(text: Column, n: int) -> Column:
    """Return the distinct hashes of the text's lower-cased word n-grams."""
    return map_texts(lambda texts: list(_shingle_sets(texts, n)), "array<long>", text)


def shingle_summary(text: Column, n: int) -> Column:
    """Return the shingle set's ``digest``, ``size``, MinHash ``signature`` and ``sketch`` (64 one-bit MinHashes)."""
    schema = "struct<digest: binary, size: long, signature: array<short>, sketch: long>"
    return map_texts(
        lambda texts: [
            _summarize_shingles(shingles) for shingles in _shingle_sets(texts, n)
        ],
        schema,
        text,
    )
