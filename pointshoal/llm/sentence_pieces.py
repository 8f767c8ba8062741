"""Encode text to token ids with a SentencePiece BPE model, and decode ids back to text.

Both operations are a single pass over the rows with no shuffle. Text is first split at positions that no vocabulary
piece can span, which for most models are word boundaries. Each distinct segment is then encoded once with a
backtracking encoder. The ``sentencepiece`` library only supplies text normalisation and the surface forms of ids.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from pointshoal.llm.backtracking import BacktrackingEncoder
from pointshoal.llm.batches import (
    split_texts,
    map_texts,
    to_byte_buffer,
    is_utf8_char_start,
)
from pointshoal.llm.piece_model import Vocabulary
from pointshoal.llm.text import named, text_or_empty

# Each task clears its segment cache once the estimated size exceeds this limit.
CACHE_BYTES = 96 << 20
# Size limit for the broadcast model. The largest published models are only a few megabytes.
MAX_MODEL_BYTES = 64 << 20

_ID_TYPE = np.dtype("<i4")
_CACHE_ENTRY_BYTES = 120
# bytes.join has 80 bytes of overhead per item, so the ids of very long texts are joined in batches of this size.
_JOINED_PIECES = 1 << 12
# Sentinels: a lone surrogate, which cannot occur in any piece, and an id that no model uses.
_SEPARATOR, _SEPARATOR_ID = "\ud800", 2**31 - 1


def _pack_ids(*ids: int) -> bytes:
    return b"".join(token_id.to_bytes(_ID_TYPE.itemsize, "little") for token_id in ids)


class _PieceIds(dict):
    """Mapping from piece to packed id. Out-of-vocabulary characters fall back to byte ids or the unknown id."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(
            (piece, _pack_ids(token_id)) for piece, token_id in vocabulary.ids.items()
        )
        self._byte_ids = vocabulary.byte_ids
        self._unknown = _pack_ids(vocabulary.unknown_id)

    def __missing__(self, character: str) -> bytes:
        return (
            _pack_ids(*map(self._byte_ids.get, character.encode()))
            if self._byte_ids
            else self._unknown
        )


class _SegmentEncoder:
    """Encodes segments of normalised text as packed ids and caches the results."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = BacktrackingEncoder(vocabulary.scores).split
        self._id_of = _PieceIds(vocabulary)
        self._id_of[_SEPARATOR] = _pack_ids(_SEPARATOR_ID)
        longest_first = sorted(vocabulary.whole, key=len, reverse=True)
        self._whole = (
            re.compile(f"({'|'.join(map(re.escape, longest_first))})")
            if longest_first
            else None
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _pieces(self, text: str) -> list[str]:
        if not self._whole:
            return self._split(text)
        parts = enumerate(self._whole.split(text))
        return [
            piece
            for i, part in parts
            for piece in ([part] if i % 2 else self._split(part))
        ]

    def _learn(self, segments: list[bytes]) -> None:
        """Encode and cache the segments, concatenating them to avoid per-segment search overhead."""
        pieces = self._pieces(
            "".join(segment.decode() + _SEPARATOR for segment in segments)
        )
        ids = b"".join(
            map(b"".join, batched(map(self._id_of.__getitem__, pieces), _JOINED_PIECES))
        )
        id_size = _ID_TYPE.itemsize
        ends = (
            np.flatnonzero(np.frombuffer(ids, _ID_TYPE) == _SEPARATOR_ID) * id_size
        ).tolist()
        self._known.update(
            zip(
                segments,
                [
                    ids[start + id_size : end]
                    for start, end in pairwise([-id_size, *ends])
                ],
            )
        )
        self._known_bytes += (
            len(ids) + sum(map(len, segments)) + _CACHE_ENTRY_BYTES * len(segments)
        )

    def encode(self, segments: pa.Array) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        dict_encoded = pc.dictionary_encode(segments.cast(pa.large_binary()))
        cache = self._known
        distinct_segments = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self._learn(list(filterfalse(cache.__contains__, distinct_segments)))
        return pa.array(
            list(map(cache.get, distinct_segments)), pa.large_binary()
        ).take(dict_encoded.indices)


def _build_split_table(vocabulary: Vocabulary) -> np.ndarray:
    """Build a boolean lookup table of safe split points, indexed by ``256 * byte + next_byte``.

    A split is safe at a character boundary whose byte pair does not join two characters in any piece.
    """
    table = np.tile(is_utf8_char_start(np.arange(256)), 256)
    for left, right in {pair for piece in vocabulary.ids for pair in pairwise(piece)}:
        table[256 * left.encode()[-1] + right.encode()[0]] = False
    return table


class _Codec:
    """Encoder and decoder for a broadcast model. Lookup tables are built lazily in the task that uses them."""

    def __init__(self, model: Broadcast):
        self._model = model

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.value)

    @cached_property
    def _tables(self) -> tuple[Vocabulary, np.ndarray, _SegmentEncoder]:
        vocabulary = Vocabulary.parse(self._model.value)
        return vocabulary, _build_split_table(vocabulary), _SegmentEncoder(vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        vocabulary, split_table, segment_encoder = self._tables
        normalised = [
            self._library.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = to_byte_buffer(pa.array(normalised, pa.large_binary()))
        segments = split_texts(
            data, offsets, split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        data, offsets = to_byte_buffer(segment_encoder.encode(segments.values))
        ids = data.view(_ID_TYPE)
        offsets = offsets[segments.offsets.to_numpy()] // _ID_TYPE.itemsize
        return (
            (ids, offsets)
            if vocabulary.byte_ids
            else _collapse_unknown_runs(ids, offsets, vocabulary.unknown_id)
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        if pa.types.is_list(sequences.type):
            ids = sequences.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
            offsets = np.cumsum([0, *sequences.value_lengths().fill_null(0).to_numpy()])
        else:
            data, offsets = to_byte_buffer(sequences.fill_null(b""))
            if (offsets % _ID_TYPE.itemsize).any():
                raise ValueError("packed ids must have four bytes each")
            ids, offsets = data.view(_ID_TYPE), offsets // _ID_TYPE.itemsize
        processor = self._library
        ids = np.where(
            (ids >= 0) & (ids < processor.vocab_size()), ids, processor.unk_id()
        ).astype(np.int32)
        return pa.array(
            [processor.decode(ids[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into one, and adjust the offsets."""
    is_unknown = ids == unknown_id
    repeat_indices = np.setdiff1d(
        np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
    )
    return np.delete(ids, repeat_indices), offsets - np.searchsorted(
        repeat_indices, offsets
    )


def _read_model(model_file: str) -> bytes:
    if Path(model_file).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_file} is too large for a SentencePiece model")
    return Path(model_file).read_bytes()


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    *,
    add_begin: bool = True,
    add_end: bool = True,
    packed: bool = False,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add ``ids_col`` with each text's token ids, identical to ``sentencepiece`` output without sampling.

    The ids are an integer array or, if ``packed``, a binary value of little-endian 32-bit integers.
    ``model_file`` must be a BPE model. It is broadcast, so executors do not need a local copy.

    Null or empty text yields only the BOS and EOS ids. Long texts are not truncated and take linear time and
    memory, even without spaces. Ties between merge scores go to the leftmost merge. Invalid UTF-8 bytes are treated
    as U+FFFD. Duplicate rows are each encoded, and empty input gives empty output. An existing ``ids_col`` is
    replaced; all other columns pass through unchanged, including nulls.
    """
    model = _read_model(model_file)
    processor = SentencePieceProcessor(model_proto=model)
    # Validate on the driver so that an unsupported model fails here rather than in every task.
    Vocabulary.parse(model)
    special_tokens = [(slice(-1), processor.bos_id())] * add_begin + [
        (slice(1, None), processor.eos_id())
    ] * add_end
    if any(token_id < 0 for _, token_id in special_tokens):
        raise ValueError("the model lacks the begin or end id that was asked for")
    codec = _Codec(docs.sparkSession.sparkContext.broadcast(model))

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        for offset_slice, token_id in special_tokens:
            ids = np.insert(ids, offsets[offset_slice], token_id)
            offsets = offsets + np.arange(len(offsets))
        if not packed:
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        buffers = [None, pa.py_buffer(offsets * _ID_TYPE.itemsize), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    return docs.withColumn(
        ids_col,
        map_texts(
            encode, "binary" if packed else "array<int>", text_or_empty(text_col)
        ),
    )


def decode_pieces(
    df: DataFrame, model_file: str, *, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add ``text_col`` with the text decoded from ``ids_col``, which holds integer arrays or packed ids.

    A null or empty sequence decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown piece.
    Long sequences are not truncated, duplicate rows are each decoded, and empty input gives empty output. An
    existing ``text_col`` is replaced; all other columns pass through unchanged.
    """
    codec = _Codec(df.sparkSession.sparkContext.broadcast(_read_model(model_file)))
    ids = named(ids_col)
    if not isinstance(df.select(ids).schema[0].dataType, BinaryType):
        ids = ids.cast("array<bigint>")
    return df.withColumn(
        text_col, F.arrow_udf(lambda column: codec.decode(column), "string")(ids)
    )
