"""Density-based clustering of large point tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from pointshoal.jobs.cluster_files import cluster_file
from pointshoal.jobs.cluster_store import ClusterStore
from pointshoal.operators.box_join import box_join
from pointshoal.operators.boxes import box_counts, count_points_in_boxes, points_in_box
from pointshoal.operators.components import connected_components
from pointshoal.operators.cycles import strongly_connected_components
from pointshoal.operators.dbscan import dbscan, dbscan_by_group, flag_points
from pointshoal.operators.density import classify_points
from pointshoal.operators.features import clean_points
from pointshoal.operators.gaps import fill_gaps
from pointshoal.operators.grid import (
    assign_cells,
    bounding_box,
    cell_histogram,
    distinct_points,
)
from pointshoal.operators.merging import (
    cluster_aliases,
    global_cluster_ids,
    merge_tile_labels,
    relabel,
    resolve_labels,
)
from pointshoal.operators.model import ClusterModel
from pointshoal.operators.nearest import (
    k_nearest_neighbours,
    nearest_distance,
    nearest_join,
)
from pointshoal.operators.outliers import local_outlier_factors
from pointshoal.operators.outlines import cluster_outlines, outline_corners
from pointshoal.operators.peaks import density_peak_clusters
from pointshoal.operators.projection import Projection, project_2d
from pointshoal.operators.radius import radius_digest, radius_join
from pointshoal.operators.reachability import reachable_from
from pointshoal.operators.tiles import halo_join, tile_margins, tile_zones
from pointshoal.operators.tiling import balanced_tiles, best_split
from pointshoal.operators.tuning import (
    curve_knee,
    dbscan_with_tuned_eps,
    distance_curve,
    position_gaps,
    suggest_eps,
)
from pointshoal.session import build_session
from pointshoal.sources.feature_files import read_points_lenient
from pointshoal.sources.outputs import write_labels
from pointshoal.sources.point_files import read_points
from pointshoal.staging import scratch_scope, stage

__all__ = [
    "ClusterModel",
    "ClusterStore",
    "Projection",
    "assign_cells",
    "balanced_tiles",
    "best_split",
    "bounding_box",
    "box_counts",
    "box_join",
    "build_session",
    "cell_histogram",
    "classify_points",
    "clean_points",
    "cluster_aliases",
    "cluster_file",
    "cluster_outlines",
    "connected_components",
    "count_points_in_boxes",
    "curve_knee",
    "dbscan",
    "dbscan_by_group",
    "dbscan_with_tuned_eps",
    "density_peak_clusters",
    "distance_curve",
    "distinct_points",
    "fill_gaps",
    "flag_points",
    "global_cluster_ids",
    "halo_join",
    "k_nearest_neighbours",
    "local_outlier_factors",
    "merge_tile_labels",
    "nearest_distance",
    "nearest_join",
    "outline_corners",
    "points_in_box",
    "position_gaps",
    "project_2d",
    "radius_digest",
    "radius_join",
    "reachable_from",
    "read_points",
    "read_points_lenient",
    "relabel",
    "resolve_labels",
    "scratch_scope",
    "stage",
    "strongly_connected_components",
    "suggest_eps",
    "tile_margins",
    "tile_zones",
    "write_labels",
]

# Pickle this package by value, so executors need NumPy and PyArrow but do not need pointshoal installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
