"""Edge-case rows to append to the sample tables. All rows, including the malformed text, are synthetic test data."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

NOON = datetime(2024, 3, 9, 12)
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
MIDNIGHT = datetime(2024, 3, 12)
LARGE_COORDINATE = 2.0**49

_POSITIONS = [
    *[
        (0.0, -0.0),
        (-0.0, 0.0),
        (None, 1.0),
        (NAN, 1.0),
        (1.0, -INF),
        (-3.02, 2.5),
        (-0.5, -0.5),
    ],
    *[(30 + 0.25 * step, 30.0) for step in range(6) for _ in range(2)],
    *[
        (LARGE_COORDINATE + 0.125 * step, -LARGE_COORDINATE)
        for step in (0, 1, 2, 2, 4, 7)
    ],
]
_DEFAULT_FEATURE_VALUES = (0.5, 0.1, 230.0, 2.0, 0.0, 0.0, 0.0)
_MALFORMED_POINT_LINES = [
    "",
    "1",
    "1,2,",
    '"1",2',
    "1e999,2",
    "NaN,2",
    "1d,2",
    "0x1p1,2",
    "1,\t2",
]
_FEATURE_LINES = [
    *['"1.5",+1.50,15E-1', "1.5,1.5,1.5", "1.5,1.5,9"],
    *[',"",', '"a,b", c ,é', "", "1,2", "1,2,3,", "1,2,1e999"],
]

EXTRA_ROWS = {
    "points": [
        *[
            (point_id, None, x, y, NOON, " Idle" if point_id % 5 else None)
            for point_id, (x, y) in enumerate(_POSITIONS, -9)
        ],
        *[
            (
                100 + i,
                1,
                40.0,
                40.0,
                NOON + timedelta(days=i // 2, microseconds=i // 6),
                None,
            )
            for i in range(8)
        ],
    ],
    "new_points": [
        *[(1, None, 30.0, 30.25, DST_GAP_TIME, MIDNIGHT)] * 3,
        (2, None, LARGE_COORDINATE, -LARGE_COORDINATE, MIDNIGHT, MIDNIGHT),
        (3, 99, NAN, 0.0, NOON, NOON),
        (4, 99, 0.0, None, NOON, NOON),
    ],
    "point_changes": [
        (1, 2, "delete", None, None, NOON),
        (2, 3, "upsert", 1.0, 1.0, NOON),
        (3, 3, "delete", None, None, NOON),
        (4, -7, "upsert", 30.0, 30.0, NOON),
        (5, 100, "upsert", INF, 1.0, NOON),
        (6, 101, "Delete", None, None, NOON),
        (7, 999, None, 0.0, 0.0, NOON),
    ],
    "boxes": [
        (1, -9e14, -9e14, 9e14, 9e14),
        (2, 30.0, 30.0, 31.0, 30.0),
        (3, 1.0, 1.0, -1.0, -1.0),
        (4, -INF, 0.0, 1.0, 1.0),
        (5, -1e9, -1.5, 1e9, -1.0),
        (
            6,
            LARGE_COORDINATE,
            -LARGE_COORDINATE - 1,
            LARGE_COORDINATE + 1,
            -LARGE_COORDINATE + 1,
        ),
        (7, 0.0, -0.0, -0.0, 0.0),
    ],
    "tiles": [
        (1, -4.0, -2.0, 0.0, 0.0),
        (2, 30.0, 29.5, 30.5, 1e12),
        (3, NAN, 0.0, 1.0, 1.0),
        (4, 30.75, 30.0, 30.5, 31.0),
    ],
    "shard_labels": [
        *[
            (1, 1, 1, "border"),
            (1, 2, 1, "border"),
            (1, 3, 1, "core"),
            (2, 1, 2, "border"),
            (2, 1, 3, "border"),
        ],
        *[
            (3, 1, 1, "Core"),
            (4, 4, 0, "core"),
            (4, 4, 0, "noise"),
            (4, 4, 0, "border"),
            (5, 4, 0, "noise"),
        ]
        * 2,
    ],
    "graph_edges": [
        *[(1, 2), (2, 3), (3, 1), (1, 2), (4, 4), (5, None), (None, None)],
        *[(-(2**63), 2**63 - 1), (3, 2**63 - 1)],
    ],
    "graph_vertices": [(1, True), (2, True), (4, True), (6, True), (7, None)],
    "meter_readings": [
        *[
            (
                n,
                None,
                1,
                MIDNIGHT + timedelta(minutes=n),
                NOON,
                4.0 + n,
                *_DEFAULT_FEATURE_VALUES[1:],
            )
            for n in range(-2, 3)
        ],
        *[
            (10 + i // 2, None, 1, DST_GAP_TIME, NOON, *_DEFAULT_FEATURE_VALUES)
            for i in range(4)
        ],
        (20, 2, 2, NOON, NOON, *_DEFAULT_FEATURE_VALUES),
        (21, 2, 2, NOON, MIDNIGHT, NAN, INF, None, *_DEFAULT_FEATURE_VALUES[3:]),
    ],
    "point_lines": [
        *[
            (1, line_no, text)
            for line_no, text in enumerate(
                ["1,2", " +.5 , 5. ", "1,2", "1e0,2,3,4", "-0,0"], 1
            )
        ],
        *[(2, 1, "x,y"), (3, 1, ""), (3, 2, ""), (3, 3, "7,7")],
        *[
            (file_id, line_no, text)
            for file_id, malformed_line in enumerate(_MALFORMED_POINT_LINES, 10)
            for line_no, text in enumerate(["x,y", "3,4", malformed_line], 1)
        ],
    ],
    "feature_lines": [
        (1, line_no, text) for line_no, text in enumerate(_FEATURE_LINES, 1)
    ],
    "meter_lines": [
        (1, line_no, text)
        for line_no, text in enumerate(
            [
                "Date;Time",
                "10/3/2024;02:30:00;1;.5; 230 ;?;;+1e0;0",
                " 29/02/2024 ; 23:59:59 ;1;0;230;4;5;6;7",
                "29/2/2023;00:00:00;1;0;230;4;5;6;7",
                "1/1/24;00:00:00;1;0;230;4;5;6;7",
                "1/1/2024;24:00:00;1;0;230;4;5;6;7",
                "1/1/2024;10:00:60;1;0;230;4;5;6;7",
                "1/1/2024;10:00:00;1,5;0;230;4;5;6;7",
                "1/1/2024;10:00:00;1;0;NaN;4;5;6;7",
                "1/1/2024;10:00:00;1;0;230;4;5;6;7;",
                "",
                "Date;Time",
            ],
            1,
        )
    ],
}


def write_edge_case_tables(source_dir, target_dir):
    for name, rows in EXTRA_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(pa.concat_tables([table, extra]), target_dir / f"{name}.parquet")
