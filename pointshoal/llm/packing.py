"""Pack pieces into sequences using bounded-space online best-fit bin packing (Csirik and Johnson, 2001).

Pieces are randomly partitioned into streams, one per task. Each task keeps a bounded number of sequences open, so
its memory use is independent of the stream length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.text import nest_row, named, unnest_row
from pointshoal.operators.relational import get_target_partitions
from pointshoal.staging import stage_with_metrics

# Approximate minimum number of pieces per stream, since every stream ends with a partially filled sequence.
STREAM_PIECES = 20_000


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins.

    A bitset indexes the bins by free space: bit ``f`` is set while some bin has exactly ``f`` free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.n_open = self.n_started = 0
        self._bitset = 0
        self._by_free: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin, and return the bin id and the item's offset in that bin.

        If no bin has room, open a new one, first closing the fullest bin if needed to stay within ``limit``.
        """
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self.capacity, self.n_started
            self.n_started += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 1024,
    lookahead: int = 2048,
    *,
    shuffle: bool = True,
    length_col: str = "length",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, assigning each piece to a sequence of at most ``capacity`` tokens.

    Each stream is processed in random batches of about ``lookahead`` pieces, sorted by descending length, which
    needs about 1% fewer sequences than a purely random order. The order is staged before packing, so a retried task
    produces the same sequences. With ``shuffle=False``, streams are coalesced from whole staged partitions: no piece
    crosses the network, but a sequence then only combines pieces that were stored together.

    Duplicate rows are packed separately, and ties in length keep their random order. A piece with null or zero
    length uses no space; a negative length or one above ``capacity`` raises ``ValueError``. Other columns pass
    through, and existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty result.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError("capacity, open_bins and lookahead must be at least 1")
    length = F.coalesce(named(length_col).cast("long"), F.lit(0))
    df = nest_row(
        pieces, length=length, arrival=F.xxhash64(F.monotonically_increasing_id())
    )
    df, metrics = stage_with_metrics(
        df, pieces=F.count("*"), unfit=F.count_if(~F.col("length").between(0, capacity))
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have a length outside 0 to {capacity}"
        )
    n_batches = max(1, math.ceil(metrics["pieces"] / lookahead))
    n_streams = max(
        1,
        min(
            metrics["pieces"] // STREAM_PIECES,
            get_target_partitions(pieces.sparkSession),
        ),
    )

    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bins = OpenBins(capacity, open_bins)
        for lengths in batches:
            placements = np.array(
                [bins.place(size) for size in lengths.to_pylist()], np.int64
            ).reshape(-1, 2)
            yield pa.StructArray.from_arrays(list(placements.T), ["number", "offset"])

    if shuffle:
        batched = df.withColumn("lot", F.pmod("arrival", F.lit(n_batches)))
        batched = batched.repartitionById(
            n_streams, (F.col("lot") % n_streams).cast("int")
        )
    else:
        batched = df.withColumn(
            "lot", F.pmod("arrival", F.lit(math.ceil(n_batches / n_streams)))
        ).coalesce(n_streams)
    # Only lengths are sent to Python. Each placement depends on all earlier pieces, so filter pushdown must be blocked.
    placement = F.arrow_udf(pack, "number long, offset long").asNondeterministic()(
        "length"
    )
    streams = batched.sortWithinPartitions(
        "lot", F.desc("length"), "arrival"
    ).withColumn("stream", F.spark_partition_id())
    sequence_id = F.col("place.number") * n_streams + F.col("stream")
    return unnest_row(
        streams.withColumn("place", placement),
        sequence_id=sequence_id,
        offset=F.col("place.offset"),
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, offsets``: each sequence's concatenated ``ids`` and its pieces' start offsets."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        concatenated.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
