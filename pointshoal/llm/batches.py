"""Helpers for Arrow batches within a task: size-bounded slicing, word splitting and iterating over sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pointshoal.kernels.arrays import factorize_groups, runs

# Texts are processed in slices of about this many bytes. A longer text is never split; it is the last in its slice.
SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    for first, count in zip(*runs((np.cumsum(sizes) - sizes) // SLICE_BYTES)):
        yield slice(int(first), int(first + count))


def map_texts(
    function: Callable[[pa.Array], Sequence], return_type: str, text: Column
) -> Column:
    """Apply ``function``, which returns one value of SQL type ``return_type`` per text, to slices of non-null texts."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(function(texts[text_slice]), arrow_type)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *parts])

    return F.arrow_udf(apply, spark_type)(text)


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's index into it, and the offsets that delimit each text's words.

    A text without words counts as one empty word.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = pc.dictionary_encode(words.flatten())
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        words.offsets.to_numpy(),
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal ``keys``. Much cheaper than ``applyInArrow`` for many small groups."""

    def iter_keyed_slices() -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            start, size = runs(factorize_groups(pa.Table.from_batches([batch]), keys))
            for key, first, count in zip(
                batch.select(keys).take(start).to_pylist(),
                start.tolist(),
                size.tolist(),
            ):
                yield key, batch.slice(first, count)

    for _, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        slices = [batch_slice for _, batch_slice in group]
        yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)


def coalesce_batches(
    results: Iterable[dict[str, np.ndarray]], batch_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Combine many small results, each a dict of equal-length columns, into batches of about ``batch_size`` rows."""

    def build_batch(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        )

    buffer, n_rows = [], 0
    for result in results:
        if size := len(next(iter(result.values()))):
            buffer.append(result)
            n_rows += size
        if n_rows >= batch_size:
            yield build_batch(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield build_batch(buffer)


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and the offsets that delimit each value."""
    _, offsets_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> pa.LargeListArray:
    """Split ``to_byte_buffer`` output into substring lists without copying. ``split_after[i]`` splits after byte i."""
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), parts)


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point, i.e. are not continuation bytes."""
    return data & 0xC0 != 0x80
