"""Index arithmetic, and conversions between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of rows a kernel expands at a time. Bounds memory use and keeps its arrays in the CPU cache.
CHUNK_ROWS = 1 << 16


def to_coordinate_array(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Return the named columns as an array with one row per axis."""
    return np.array([table[name].to_numpy() for name in names], dtype=np.float64)


def build_result_table(
    table: pa.Table,
    keep_cols: Sequence[str],
    new_cols: Mapping[str, pa.Array | np.ndarray],
) -> pa.Table:
    """Build a task's output table. Spark sends timestamps in the session time zone but only accepts UTC back."""
    columns = {name: table[name] for name in keep_cols}
    timestamp_cols = (
        name for name, column in columns.items() if getattr(column.type, "tz", None)
    )
    return pa.table(
        columns
        | {name: table[name].cast(pa.timestamp("us", "UTC")) for name in timestamp_cols}
        | new_cols
    )


def factorize_groups(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Assign a zero-based code to each distinct combination of the named columns. Null counts as a distinct value."""
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for name in names:
        column = pc.dictionary_encode(
            table[name].combine_chunks(), null_encoding="encode"
        )
        combined = codes * len(column.dictionary) + column.indices.to_numpy()
        codes = (
            pc.dictionary_encode(pa.array(combined)).indices.to_numpy().astype(np.int64)
        )
    return codes


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_block_offsets(block: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtract each block's minimum from its values, keeping them small even for blocks far from the origin."""
    block_min = np.full(block.max() + 1, np.inf)
    np.minimum.at(block_min, block, values)
    return values - block_min[block]


def runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal keys."""
    is_first = np.ones(len(sorted_keys), dtype=bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    start = np.flatnonzero(is_first)
    return start, np.diff(start, append=len(sorted_keys))


def expand_ranges(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (range id, index) for every index in the ranges ``[start, start + size)``."""
    range_id = np.repeat(np.arange(len(size)), size)
    return (
        range_id,
        np.arange(len(range_id)) + (start - (np.cumsum(size) - size))[range_id],
    )


def expand_ranges_chunked(
    start: np.ndarray, size: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of ``expand_ranges`` in chunks of about ``CHUNK_ROWS`` indices."""
    for first, count in zip(*runs((np.cumsum(size) - size) // CHUNK_ROWS)):
        range_id, index = expand_ranges(
            start[first : first + count], size[first : first + count]
        )
        yield range_id + first, index
