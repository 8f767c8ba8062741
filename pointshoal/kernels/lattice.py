"""Fixed-radius weight sums on a sparse lattice."""

from __future__ import annotations

import math

import numpy as np

from pointshoal.kernels.arrays import to_block_offsets


def sum_weights_within_radius(
    block: np.ndarray, sites: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """For each site, sum the weights of the sites in the same block within ``radius`` lattice steps.

    Each lattice column within the radius takes one prefix-sum range query, however many sites it contains.
    """
    max_step = int(radius)
    column, row = (to_block_offsets(block, values).astype(np.int64) for values in sites)
    extent = int(max(column.max(), row.max())) + max_step + 1
    key = (block * extent + column) * extent + row
    order = np.argsort(key)
    key = key[order]
    prefix_sum = np.concatenate([[0], np.cumsum(weights[order])])
    sums = np.zeros(len(key), dtype=np.int64)
    for step in range(-max_step, max_step + 1):
        centre = key + step * extent
        half_height = int(math.sqrt(radius * radius - step * step))
        sums += (
            prefix_sum[np.searchsorted(key, centre + half_height, "right")]
            - prefix_sum[np.searchsorted(key, centre - half_height)]
        )
    return sums[np.argsort(order)]
