"""Jobs that cluster CSV point files and suggest a clustering radius for them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, require_positive
from pointshoal.operators.dbscan import dbscan
from pointshoal.operators.features import clean_points
from pointshoal.operators.tuning import suggest_eps_with_and_without_last
from pointshoal.sources.feature_files import read_points_lenient
from pointshoal.sources.outputs import (
    LABEL_LINE_SCHEMA,
    validate_no_path_overlap,
    label_lines,
    read_output_csv,
)
from pointshoal.sources.point_files import parse_point_files
from pointshoal.sources.publishing import (
    DraftOutput,
    listing_digest,
    publish,
    compute_signature,
)
from pointshoal.sources.text_files import read_lines
from pointshoal.staging import scratch_scope, stage, staged_count

log = logging.getLogger(__name__)

_REJECTED_DIR = "_rejected"


def rejected_path(output: str) -> str:
    """Return the path where ``cluster_file`` lists rejected files. Label readers skip underscore-prefixed names."""
    return f"{output.rstrip('/')}/{_REJECTED_DIR}"


def cluster_file(
    spark: SparkSession,
    source: str,
    output: str,
    eps: float,
    min_points: int = 4,
    *,
    header: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """Cluster the points of a CSV file or directory, write ``x,y,cluster`` lines, and return the written output.

    A file with a malformed line is skipped entirely and listed in ``<output>/_rejected``. Input rows have no ids, so
    clusters are numbered by their lowest core point coordinates, which makes the result independent of file layout.

    The labels and the list of rejected files are published together. An interrupted call can be retried safely;
    once a call has succeeded, rerunning it fails because the output already exists.
    """
    require_positive("eps", eps)
    require_positive("min_points", min_points)
    validate_no_path_overlap(spark, source, output)

    def write(draft: DraftOutput) -> None:
        with scratch_scope(spark):
            points, rejected = parse_point_files(read_lines(spark, source), header)
            points = stage(
                points.select(F.monotonically_increasing_id().alias("point_id"), *XY)
            )
            draft.add_csv(rejected, _REJECTED_DIR, header=True)
            draft.add_csv(
                label_lines(dbscan(points, eps, min_points, number_by=XY), single_file),
                header=False,
            )
            if count := staged_count(rejected):
                log.warning(
                    "rejected %d files with lines that are not numbers; see %s",
                    count,
                    rejected_path(output),
                )

    signature = compute_signature(
        "cluster",
        listing_digest(spark, source),
        float(eps),
        int(min_points),
        header,
        single_file,
    )
    publish(spark, output, write, signature=signature)
    return read_output_csv(spark, output, LABEL_LINE_SCHEMA, header=False)


def suggest_eps_for_files(
    spark: SparkSession,
    source: str,
    *,
    header: bool = False,
    n_columns: int | None = None,
) -> DataFrame:
    """Return ``measured, eps, knee_index, curve_length`` for the numeric rows of a CSV file or directory."""
    features = read_points_lenient(spark, source, header, n_columns).drop("file_id")
    knees = suggest_eps_with_and_without_last(
        clean_points(features, features.columns), features.columns
    )
    return knees.select("measured", "eps", "knee_index", "curve_length")
