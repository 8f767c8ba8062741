"""Check each built-in query against its reference SQL."""

import pytest

from pointshoal.plans import (
    analysis,
    changes,
    clustering,
    files,
    graphs,
    grid,
    neighbours,
    readings,
    streams,
    tiles,
    tuning,
)
from tests.support import assert_equals_sql

EXPECTED_SQL = {
    clustering.cluster_points: clustering.CLUSTER_POINTS_SQL,
    clustering.cluster_by_site: clustering.CLUSTER_BY_SITE_SQL,
    clustering.cluster_with_tuned_eps: clustering.CLUSTER_WITH_TUNED_EPS_SQL,
    clustering.cluster_sites_with_tuned_eps: clustering.CLUSTER_SITES_WITH_TUNED_EPS_SQL,
    clustering.cluster_space_time: clustering.CLUSTER_SPACE_TIME_SQL,
    clustering.cluster_parameter_sweep: clustering.CLUSTER_PARAMETER_SWEEP_SQL,
    clustering.recluster_noise: clustering.RECLUSTER_NOISE_SQL,
    clustering.cluster_hierarchy: clustering.CLUSTER_HIERARCHY_SQL,
    clustering.density_peak_clusters: clustering.DENSITY_PEAK_CLUSTERS_SQL,
    tuning.distance_curve: tuning.DISTANCE_CURVE_SQL,
    tuning.suggest_eps: tuning.SUGGEST_EPS_SQL,
    tuning.suggest_eps_by_site: tuning.SUGGEST_EPS_BY_SITE_SQL,
    tuning.suggest_eps_by_min_points: tuning.SUGGEST_EPS_BY_MIN_POINTS_SQL,
    neighbours.radius_pairs: neighbours.RADIUS_PAIRS_SQL,
    neighbours.radius_match_by_site: neighbours.RADIUS_MATCH_BY_SITE_SQL,
    neighbours.classify_points: neighbours.CLASSIFY_POINTS_SQL,
    neighbours.nearest_distances: neighbours.NEAREST_DISTANCES_SQL,
    neighbours.k_nearest_neighbours: neighbours.K_NEAREST_NEIGHBOURS_SQL,
    neighbours.knn_load_classes: neighbours.KNN_LOAD_CLASSES_SQL,
    grid.assign_cells: grid.ASSIGN_CELLS_SQL,
    grid.cell_histogram: grid.CELL_HISTOGRAM_SQL,
    grid.grid_bounding_box: grid.GRID_BOUNDING_BOX_SQL,
    grid.distinct_points: grid.DISTINCT_POINTS_SQL,
    grid.points_in_box: grid.POINTS_IN_BOX_SQL,
    grid.count_points_in_boxes: grid.COUNT_POINTS_IN_BOXES_SQL,
    grid.box_cell_counts: grid.BOX_CELL_COUNTS_SQL,
    grid.best_box_splits: grid.BEST_BOX_SPLITS_SQL,
    grid.dense_cell_regions: grid.DENSE_CELL_REGIONS_SQL,
    tiles.balanced_tiles: tiles.BALANCED_TILES_SQL,
    tiles.tile_margins: tiles.TILE_MARGINS_SQL,
    tiles.halo_copies: tiles.HALO_COPIES_SQL,
    tiles.tile_zones: tiles.TILE_ZONES_SQL,
    tiles.tile_load_report: tiles.TILE_LOAD_REPORT_SQL,
    tiles.cluster_per_tile: tiles.CLUSTER_PER_TILE_SQL,
    tiles.cluster_points_tiled: tiles.CLUSTER_POINTS_TILED_SQL,
    tiles.cluster_through_tiles: tiles.CLUSTER_THROUGH_TILES_SQL,
    graphs.connected_components: graphs.CONNECTED_COMPONENTS_SQL,
    graphs.strong_components: graphs.STRONG_COMPONENTS_SQL,
    graphs.reachable_undirected: graphs.REACHABLE_UNDIRECTED_SQL,
    graphs.reachable_directed: graphs.REACHABLE_DIRECTED_SQL,
    graphs.cluster_aliases: graphs.CLUSTER_ALIASES_SQL,
    graphs.global_cluster_ids: graphs.GLOBAL_CLUSTER_IDS_SQL,
    graphs.relabel_shard_copies: graphs.RELABEL_SHARD_COPIES_SQL,
    graphs.merge_shard_labels: graphs.MERGE_SHARD_LABELS_SQL,
    analysis.cluster_summary: analysis.CLUSTER_SUMMARY_SQL,
    analysis.cluster_gaps: analysis.CLUSTER_GAPS_SQL,
    analysis.rank_noise_points: analysis.RANK_NOISE_POINTS_SQL,
    analysis.name_clusters_from_labels: analysis.NAME_CLUSTERS_FROM_LABELS_SQL,
    analysis.cluster_silhouettes: analysis.CLUSTER_SILHOUETTES_SQL,
    analysis.compare_clusterings: analysis.COMPARE_CLUSTERINGS_SQL,
    analysis.track_weekly_clusters: analysis.TRACK_WEEKLY_CLUSTERS_SQL,
    analysis.assign_new_points: analysis.ASSIGN_NEW_POINTS_SQL,
    analysis.emerging_clusters: analysis.EMERGING_CLUSTERS_SQL,
    changes.apply_point_changes: changes.APPLY_POINT_CHANGES_SQL,
    changes.recluster_after_changes: changes.RECLUSTER_AFTER_CHANGES_SQL,
    readings.profile_reading_features: readings.PROFILE_READING_FEATURES_SQL,
    readings.nearest_reading_distances: readings.NEAREST_READING_DISTANCES_SQL,
    readings.site_operating_modes: readings.SITE_OPERATING_MODES_SQL,
    readings.abnormal_meter_episodes: readings.ABNORMAL_METER_EPISODES_SQL,
    readings.fill_meter_gaps: readings.FILL_METER_GAPS_SQL,
    files.validate_point_files: files.VALIDATE_POINT_FILES_SQL,
    files.clean_feature_rows: files.CLEAN_FEATURE_ROWS_SQL,
    files.cluster_three_features: files.CLUSTER_THREE_FEATURES_SQL,
    files.subset_size_study: files.SUBSET_SIZE_STUDY_SQL,
    streams.stream_upsert_readings: streams.CURRENT_READINGS_SQL,
    streams.stream_feature_covariance: streams.FEATURE_COVARIANCE_SQL,
    streams.stream_cell_histogram: streams.ARRIVAL_HISTOGRAM_SQL,
    streams.stream_noise_alerts: streams.NOISE_ALERTS_SQL,
    streams.stream_daily_noise_rates: streams.DAILY_NOISE_RATES_SQL,
    streams.stream_daily_clusters: streams.DAILY_CLUSTERS_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, duck, checked_plans, query):
    assert_equals_sql(checked_plans(query(spark, data_dir)), duck, EXPECTED_SQL[query])
