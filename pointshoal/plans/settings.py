"""Clustering and tiling parameters tuned for the point and reading tables."""

EPS = 0.25
MIN_POINTS = 4
CELL_SIZE = 2 * EPS
MAX_TILE_POINTS = 500
# 0.5x, 1x and 2x the default radius.
RADII = (0.125, 0.25, 0.5)
# Radius for clustering on active and reactive power, in kW.
POWER_EPS = 0.045
