"""Tests for file readers, file jobs and the CLI. All input files, including malformed lines, are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pointshoal import cli
from pointshoal.jobs import readings
from pointshoal.jobs.exports import convert_exports
from pointshoal.jobs.size_study import write_subsets
from pointshoal.operators.relational import create_literal_df
from pointshoal.sources.feature_files import read_points_lenient
from pointshoal.sources.outputs import write_csv
from pointshoal.sources.point_files import MalformedPointFileError, read_points
from pointshoal.sources.tables import FEATURE_SCHEMA
from pointshoal.sources.text_files import read_lines
from tests.support import NAN, make_points_df, collect_sorted

MALFORMED_CSV_LINES = [
    "x,y",
    "1.0,2.0",
    "1.00,2.0",
    "3.0,abc",
    "4.0,5.0,6.0",
    "",
    '"7,5",',
]
METER_EXPORT_LINES = [
    "Date;Time;a;b;c;d;e;f;g",
    "10/3/2024;02:30:00;1;0;230;?;;0;0",
    "1/1/2024;00:00:00;1;0;230;4;0;0;0",
    "1/1/2024;00:01:00;2;0;231;8;0;0;0",
    "",
    "30/2/2024;00:00:00;1;0;232;4;0;0;0",
    "1/1/2024;25:00:00;1;0;230;4;0;0;?",
    "1/1/2024;00:02:00;1;0;high;4;0;0;0",
    "1/1/2024;00:0",
]


def write_files(directory, **files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def read_output_lines(directory):
    return sorted(
        line
        for part in directory.glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_lines_are_numbered_across_splits_and_in_compressed_files(spark, tmp_path):
    lines = [str(line_no) for line_no in range(1, 2001)]
    source = write_files(tmp_path / "in", first=lines, second=lines[:700])
    (tmp_path / "in" / "third.csv.gz").write_bytes(gzip.compress(b"1\r\n2\r\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        rows = read_lines(spark, source).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 2702
    assert all(str(row.line_no) == row.line_text for row in rows)


def test_strict_reader_reports_malformed_file_and_line(spark, tmp_path):
    with pytest.raises(MalformedPointFileError, match=r"untidy\.csv: line 4"):
        read_points(
            spark,
            write_files(tmp_path / "in", untidy=MALFORMED_CSV_LINES) + "/untidy.csv",
        )


def test_strict_reader_without_header_keeps_first_line(spark, tmp_path):
    points = read_points(
        spark, write_files(tmp_path / "in", plain=["1,2", "1,2", "3,4,5"]), header=False
    )
    assert collect_sorted(points, "x", "y", "z") == [
        (1, 2, None),
        (1, 2, None),
        (3, 4, 5),
    ]


def test_lenient_reader_keeps_same_rows_under_any_projection(spark, tmp_path):
    source = write_files(tmp_path / "in", untidy=MALFORMED_CSV_LINES)
    assert collect_sorted(read_points_lenient(spark, source), "c0") == [
        ("1.0",),
        ("1.00",),
        ("3.0",),
        ("7,5",),
        ("x",),
    ]
    assert collect_sorted(read_points_lenient(spark, source, header=True), "c1") == [
        (None,),
        ("2.0",),
        ("2.0",),
        ("abc",),
    ]


def test_cluster_command(spark, tmp_path, capsys):
    source = write_files(
        tmp_path / "in",
        a=["x,y", "5,5", "5,5", "9,9"],
        b=["p,q", "0,0", "0,1"],
        untidy=MALFORMED_CSV_LINES,
    )
    output = tmp_path / "out"
    with pytest.raises(PySparkException, match="stopped for the test"):
        write_csv(
            spark.range(2).selectExpr(
                "if(id = 0, id, raise_error('stopped for the test'))"
            ),
            str(output),
            False,
        )
    command = [
        "cluster",
        source,
        str(output),
        "1",
        "--min-points",
        "2",
        "--single-file",
    ]

    assert cli.main(command) == 0
    assert read_output_lines(output) == [
        "0.0,0.0,1",
        "0.0,1.0,1",
        "5.0,5.0,2",
        "5.0,5.0,2",
        "9.0,9.0,0",
    ]
    assert len(list(output.glob("part-*"))) == 1
    assert any("untidy.csv" in line for line in read_output_lines(output / "_rejected"))

    assert cli.main(command) == cli.EXIT_FAILURE
    assert "finished result" in capsys.readouterr().err


@pytest.mark.parametrize("eps", ["0", "-1", "nan"])
def test_cluster_command_rejects_invalid_eps(eps):
    with pytest.raises(SystemExit):
        cli.main(["cluster", "in", "out", eps])


def test_cluster_command_rejects_missing_input_and_overlapping_output(
    spark, tmp_path, capsys
):
    assert (
        cli.main(["cluster", str(tmp_path / "absent"), str(tmp_path / "out"), "1"])
        == cli.EXIT_FAILURE
    )
    assert "does not exist" in capsys.readouterr().err
    assert (
        cli.main(["cluster", str(tmp_path), str(tmp_path / "out"), "1"])
        == cli.EXIT_FAILURE
    )
    assert "overlaps the input" in capsys.readouterr().err


def test_write_csv_does_not_overwrite_completed_output_or_unrelated_files(
    spark, tmp_path
):
    output = write_files(tmp_path / "out")
    write_csv(spark.range(3), output, header=False)
    assert (
        write_csv(
            spark.range(3).repartition(2), output, header=False, reuse=True
        ).count()
        == 3
    )
    with pytest.raises(FileExistsError, match="other input"):
        write_csv(spark.range(2), output, header=False, reuse=True)
    unrelated_dir = write_files(tmp_path / "other", notes=["keep me"])
    for path in (output, unrelated_dir, f"{unrelated_dir}/notes.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(2), path, header=False)
    assert read_output_lines(tmp_path / "out") == ["0", "1", "2"]
    assert [file.name for file in (tmp_path / "other").iterdir()] == ["notes.csv"]


def test_tune_command_accepts_any_number_of_columns(spark, tmp_path, capsys):
    source = write_files(
        tmp_path / "in",
        two=["x,y", "0,0", "0,1", "2,1", "5,5", "17,21", "17.0,21", "1,2,3"],
    )
    assert cli.main(["tune", source]) == 0
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "measured=all eps=5.0 knee_index=3 curve_length=5",
        "measured=all_but_last eps=3.0 knee_index=1 curve_length=3",
    ]


def test_validate_command_lists_only_malformed_files(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "validate",
                write_files(
                    tmp_path / "in", good=["x,y", "1,2"], untidy=MALFORMED_CSV_LINES
                ),
            ]
        )
        == cli.EXIT_FAILURE
    )
    (report,) = capsys.readouterr().out.splitlines()
    assert report.endswith(
        "untidy.csv n_headers=1 n_data_lines=6 n_bad=3 first_bad_line=4"
    )


def test_convert_exports_is_idempotent(spark, tmp_path):
    source = write_files(tmp_path / "in", meter=METER_EXPORT_LINES)
    output = str(tmp_path / "out")
    assert cli.main(["convert", source, output]) == 0
    converted = collect_sorted(
        convert_exports(spark, source, output), "read_at", "current_a"
    )
    assert converted == [
        (datetime(2024, 1, 1, 0, 0), 4),
        (datetime(2024, 1, 1, 0, 1), 8),
        (datetime(2024, 3, 10, 2, 30), None),
    ]
    reasons = collect_sorted(
        spark.read.parquet(f"{output}/quarantine"), "line_no", "reason"
    )
    assert reasons == [
        (6, "bad date"),
        (7, "bad time"),
        (8, "bad voltage"),
        (9, "wrong number of fields"),
    ]


def test_prepare_command_writes_same_points_with_and_without_header(spark, tmp_path):
    assert (
        cli.main(
            [
                "prepare",
                write_files(tmp_path / "in", meter=METER_EXPORT_LINES),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    points = read_output_lines(tmp_path / "out" / "tuning")
    assert len(points) == 3
    assert read_output_lines(tmp_path / "out" / "clustering") == [*points, "x,y"]


def test_subsets_do_not_depend_on_row_order(spark, tmp_path):
    points = make_points_df(spark, [(NAN, 0), *((i / 3, 0.1) for i in range(50))])
    subset_rows = collect_sorted(
        write_subsets(points, str(tmp_path / "a"), [5, 20, 99])
    )
    assert subset_rows == collect_sorted(
        write_subsets(points.orderBy(F.desc("x")), str(tmp_path / "b"), [5, 20, 99])
    )
    assert [row[0] for row in subset_rows] == [5] * 5 + [20] * 20 + [99] * 50
    assert "point_id,x,y" in read_output_lines(tmp_path / "a" / "subset_size=20")


def test_study_command_partitions_output_by_parameters(spark, tmp_path, capsys):
    points = make_points_df(spark, [(i / 2, 0) for i in range(20)]).withColumn(
        "seen_at", F.col("point_id")
    )
    points.write.parquet(str(tmp_path / "in"))
    options = ["--sizes", "1", "50", "--min-points", "3"]
    assert (
        cli.main(["study", str(tmp_path / "in"), str(tmp_path / "out"), *options]) == 0
    )
    assert (
        capsys.readouterr().out
        == "subset_size=50 eps=0.5 n_points=20 n_clusters=1 n_core=18 n_border=2 n_noise=0\n"
    )
    assert (
        len(
            read_output_lines(
                tmp_path / "out/subset_size=50/eps=0.5/min_points=3/n_points=20"
            )
        )
        == 20
    )


def test_interrupted_readings_job_reuses_completed_stages(spark, tmp_path, monkeypatch):
    readings_df = create_literal_df(
        spark,
        f"reading_id long, {FEATURE_SCHEMA}",
        [(n, n // 4 * 9, *[0] * 6) for n in range(9)],
    )

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(readings, "dbscan", raise_interrupted)
        readings.cluster_readings(readings_df, str(tmp_path), eps=1)
    monkeypatch.setattr(readings, "project_2d", raise_interrupted)
    labels = readings.cluster_readings(readings_df, str(tmp_path), eps=1)
    assert [
        cluster for _, cluster in collect_sorted(labels, "reading_id", "cluster_id")
    ] == [1] * 4 + [2] * 4 + [0]
    assert len(read_output_lines(tmp_path / "eps=1.0,min_points=4" / "csv")) == 9
