"""Command-line entry points for the file-based jobs."""

from __future__ import annotations

import argparse
import logging
import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pointshoal.jobs.cluster_files import cluster_file, suggest_eps_for_files
from pointshoal.jobs.exports import convert_exports, prepare_point_files
from pointshoal.jobs.readings import cluster_readings
from pointshoal.jobs.size_study import STUDY_SIZES, run_size_study, write_subsets
from pointshoal.session import NARROW_ROW_ARROW_SETTINGS, build_session
from pointshoal.sources import filesystem
from pointshoal.sources.outputs import write_csv
from pointshoal.sources.point_files import validate_point_files
from pointshoal.sources.text_files import read_lines
from pointshoal.staging import stage_with_count

EXIT_FAILURE = 1
_MAX_PRINTED_FILES = 50


def positive_number(text: str) -> float:
    if not 0 < float(text) < math.inf:
        raise argparse.ArgumentTypeError(f"{text} is not positive and finite")
    return float(text)


def positive_integer(text: str) -> int:
    positive_number(text)
    return int(text)


def _print_rows(df: DataFrame) -> int:
    """Print each row on its own line and return the row count."""
    count = 0
    for count, row in enumerate(df.toLocalIterator(), start=1):
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))
    return count


def _run_cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster CSV point files and write x,y,cluster lines."""
    options = {"header": args.header, "single_file": args.single_file}
    cluster_file(spark, args.source, args.output, args.eps, args.min_points, **options)


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Suggest a radius for CSV files of numbers."""
    if not _print_rows(
        suggest_eps_for_files(
            spark, args.source, header=args.header, n_columns=args.columns
        )
    ):
        print(
            "fewer than two different numeric rows; no radius to suggest",
            file=sys.stderr,
        )
        return EXIT_FAILURE
    return None


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """List the CSV point files that clustering would refuse."""
    report = validate_point_files(read_lines(spark, args.source), args.header)
    rejected, n_rejected = stage_with_count(
        report.filter("NOT accepted").drop("accepted")
    )
    if args.report:
        write_csv(rejected, args.report, header=True)
    if _print_rows(rejected.orderBy("file_id").limit(_MAX_PRINTED_FILES)) < n_rejected:
        print(
            f"{n_rejected} files in all; --report writes the whole list",
            file=sys.stderr,
        )
    return EXIT_FAILURE if n_rejected else None


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert raw meter exports to CSV and set bad lines aside."""
    convert_exports(spark, args.source, args.output)


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Project raw meter exports to point files for tuning and clustering."""
    prepare_point_files(read_lines(spark, args.source, numbered=False), args.output)


def _run_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Project, tune and cluster a Parquet table of meter readings; resumes after a stop."""
    cluster_readings(
        spark.read.parquet(args.source), args.output, args.eps, args.min_points
    )


def _run_subsets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write random subsets of a Parquet point table as CSV."""
    write_subsets(spark.read.parquet(args.source), args.output, args.sizes)


def _run_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune and cluster growing parts of a Parquet point table."""
    points = spark.read.parquet(args.source)
    _print_rows(
        run_size_study(points, args.output, args.sizes, args.min_points).sort(
            "subset_size"
        )
    )


_ARGUMENTS = {
    "output": {"help": "folder to write to"},
    "eps": {"type": positive_number, "help": "neighbourhood radius"},
    "--eps": {"type": positive_number, "help": "neighbourhood radius (default: tuned)"},
    "--min-points": {
        "type": positive_integer,
        "default": 4,
        "help": "neighbours of a core point, itself included",
    },
    "--header": {"action": "store_true", "help": "each file starts with a header"},
    "--no-header": {
        "action": "store_false",
        "dest": "header",
        "help": "the first line of a file is data too",
    },
    "--columns": {
        "type": positive_integer,
        "help": "fields per line (default: the most frequent number)",
    },
    "--report": {"help": "folder for the list of all refused files"},
    "--single-file": {
        "action": "store_true",
        "help": "write one file instead of one per task",
    },
    "--sizes": {
        "type": positive_integer,
        "nargs": "+",
        "default": STUDY_SIZES,
        "help": "numbers of points",
    },
}

_COMMANDS = {
    "cluster": (
        _run_cluster,
        ["output", "eps", "--min-points", "--no-header", "--single-file"],
    ),
    "tune": (_run_tune, ["--header", "--columns"]),
    "validate": (_run_validate, ["--no-header", "--report"]),
    "convert": (_run_convert, ["output"]),
    "prepare": (_run_prepare, ["output"]),
    "readings": (_run_readings, ["output", "--eps", "--min-points"]),
    "subsets": (_run_subsets, ["output", "--sizes"]),
    "study": (_run_study, ["output", "--sizes", "--min-points"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pointshoal", description="Density-based clustering on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8] (default: that of spark-submit)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("source", help="file or folder to read")
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        args.master, NARROW_ROW_ARROW_SETTINGS
    )
    try:
        filesystem.require_input_exists(spark, args.source)
        return args.run(spark, args) or 0
    except (FileExistsError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return EXIT_FAILURE
