"""Jobs that convert raw meter exports to typed readings and point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import XY
from pointshoal.operators.projection import project_2d
from pointshoal.sources.meter_exports import (
    parse_complete_features,
    parse_meter_exports,
)
from pointshoal.sources.outputs import validate_no_path_overlap, read_output_csv
from pointshoal.sources.publishing import (
    DraftOutput,
    content_digest,
    listing_digest,
    publish,
    compute_signature,
)
from pointshoal.sources.tables import FEATURE_SCHEMA, FEATURES
from pointshoal.sources.text_files import read_lines
from pointshoal.staging import scratch_scope, stage, stage_with_metrics

_READING_SCHEMA = f"file_id string, read_at timestamp_ntz, {FEATURE_SCHEMA}"


def convert_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert a directory of exports to CSV in ``<output>/readings`` and return the written output.

    Malformed lines go to the table ``<output>/quarantine`` with their file, line number and reason. A rerun on the
    same files returns the existing output without parsing them again, and fails if the files have changed.
    """
    validate_no_path_overlap(spark, source, output)

    def write(draft: DraftOutput) -> None:
        with scratch_scope(spark):
            parsed = stage(parse_meter_exports(read_lines(spark, source)))
            valid = parsed.filter("reason IS NULL")
            invalid = parsed.filter("reason IS NOT NULL")
            draft.add_table(
                invalid.select("file_id", "line_no", "reason", "line_text"),
                "quarantine",
            )
            draft.add_csv(
                valid.select("file_id", "read_at", *FEATURES), "readings", header=True
            )

    publish(
        spark,
        output,
        write,
        signature=compute_signature("convert", listing_digest(spark, source)),
        reuse=True,
    )
    return read_output_csv(spark, f"{output}/readings", _READING_SCHEMA, header=True)


def prepare_point_files(lines: DataFrame, output: str) -> DataFrame:
    """Project export lines with complete features to 2D and return their ``file_id, line_no, x, y``.

    Atomically writes ``x,y`` with a header to ``<output>/clustering`` and without one to ``<output>/tuning``.
    """
    features = parse_complete_features(lines)
    features, metrics = stage_with_metrics(features, digest=content_digest(features))
    points = project_2d(features, FEATURES).drop(*FEATURES)

    def write(draft: DraftOutput) -> None:
        draft.add_csv(points.select(*XY), "clustering", header=True)
        draft.add_csv(points.select(*XY), "tuning", header=False)

    # Compute the signature from the input, because floating-point sums over it may round differently between runs.
    publish(
        lines.sparkSession,
        output,
        write,
        signature=compute_signature("prepare", metrics["digest"]),
    )
    return points
