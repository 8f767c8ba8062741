"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pointshoal.kernels.arrays import expand_ranges
from pointshoal.llm.batches import split_words, iter_text_slices
from pointshoal.llm.text import named, text_or_empty

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 700_000

_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!,.:;?]*)")
# Config of a tokenizer that lower-cases, drops whitespace, and splits off contractions, digits and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordEncoder(dict):
    """Per-word token id cache for tokenizers that drop whitespace, lower-case and split off punctuation."""

    def __init__(self, tokenizer: Tokenizer, limit: int = WORD_CACHE_SIZE):
        super().__init__()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        self._limit = limit

    def __missing__(self, word: str) -> bytes:
        match = _LATIN_WORD.fullmatch(word)
        if match and word != (base_word := match[1].lower()):
            ids = self[base_word] + self[match[2]]
        elif match and word.isascii():
            ids = _pack_ids([token.id for token in self._merge(word)])
        else:
            ids = _pack_ids(self._encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if len(self) > self._limit:
            self.clear()
        distinct_words, word_indices, offsets = split_words(texts)
        encoded = pa.array(
            [self[word] for word in distinct_words], pa.large_binary()
        ).take(word_indices)
        _, byte_offsets, data = encoded.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64, len(word_indices) + 1)[offsets]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(data, ID_TYPE, offsets[-1]), offsets


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
    return np.concatenate(ids), np.cumsum([0, *map(len, ids)])


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer has the config ``_WordEncoder`` requires and that all added tokens are bracketed."""
    config = json.loads(tokenizer.to_str())
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"[<\[]\S+[>\]]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    doc_idx, piece_idx = expand_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // max_length)
    )
    starts = piece_idx * max_length
    lengths = np.minimum(doc_lengths[doc_idx] - starts, max_length)
    byte_offsets = np.concatenate([[0], np.cumsum(lengths)]) * ID_TYPE.itemsize
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_idx),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        starts,
        lengths,
        pieces.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    end_id: int = 0,
    *,
    cached_words: int = WORD_CACHE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces of at most ``max_length`` tokens.

    Returns ``<id_col>, piece, start, length, ids``. ``start`` is the piece's token offset within the document, and
    ``ids`` holds its token ids as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers``
    JSON file. It is broadcast, so executors do not need a local copy. If the tokenizer encodes words independently,
    each task caches the ids of distinct words and clears the cache once it exceeds ``cached_words`` entries. The
    cache size trades memory for speed and does not affect the results.

    Null or empty text yields a single piece containing only ``end_id``. Rows with null or duplicate ids are encoded
    normally. Other columns are not read, and empty input gives empty output.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_cache = _supports_word_encoding(tokenizer)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder = _WordEncoder(tokenizer_bc.value, cached_words)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                # Python workers are reused across jobs, so Arrow's pool would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()
                texts = batch["text"][row_slice]
                ids, offsets = (
                    word_encoder.encode(texts)
                    if use_word_cache
                    else _encode_full_texts(tokenizer_bc.value, texts)
                )
                yield _split_into_pieces(
                    batch["id"][row_slice], ids, offsets, max_length, end_id
                )

    input_df = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = StructType(
        [
            input_df.schema["id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return input_df.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
