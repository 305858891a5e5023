"""Build directories of test tables that contain edge-case rows or are empty.

All rows are synthetic, including the names and corrupted text.
"""

from __future__ import annotations

import json
import shutil
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreyard.layouts import MEASURES

_FIRST_ID = 10**12
_BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
_MIDNIGHT = datetime(2024, 7, 10, tzinfo=UTC)
_LAST_INSTANT = datetime(2024, 7, 19, 23, 59, 59, 999_999, UTC)
_PATIENT = dict.fromkeys(MEASURES, 9) | {
    "nom": "N",
    "prenom": "",
    "dateNaiss": "01-01-00",
}

_CSV_LINES = {
    "trips": [
        "   ",
        ",,,",
        '"2024-05-01 00:00:00","33.4"," -41.7 "," a,""b"" "',
        "2024-02-30 00:00:00,1e2,+.5,B",
        "2024-05-01T23:59:59.5-03:30,NaN,-Infinity,B,surplus",
        "1500-03-01 00:00:00.000001,1,2,B",
        "2024-05-01,1d,0x10",
        "#no comment,1.,1e,\\",
    ],
    "energy": ["Date,lat,lon", ' 01-05-24 ,0,-0.0,"",1E-3', "x,1,2,3,4,5,6"],
    "biopsies": [
        'id,,"a,b",id,' + ",".join(MEASURES[3:]) + ",class,never_filled",
        "9223372036854775807,2147483648,1.5, 2,?,1,1,1,1,1,2",
        '9223372036854775808,-2147483648,"7",+3,1,1,1,1,1,1',
    ],
}
_MESSAGES = [
    (
        "trips",
        _BEFORE_EPOCH,
        {"dt": "1969-12-31 23:59:59.9999", "lat": 0, "lon": 0, "base": 7},
    ),
    ("trips", _MIDNIGHT, {"dt": "soon", "lat": 33.4, "lon": -41.7}),
    ("trips", _MIDNIGHT, {"lat": "33.4", "LON": 1, "extra": {"lat": 1}}),
    (
        "energy",
        _MIDNIGHT,
        {"lat": 1e7, "lon": 1e-4, "Energy_restante": 0, "Energy_consomme": nan},
    ),
    ("energy", _LAST_INSTANT, {"lat": 32, "lon": -40.25, "Energy_restante": 5}),
    ("energy", _LAST_INSTANT, {"lat": 32, "lon": -40.25, "Energy_restante": 6}),
    (
        "energy",
        _LAST_INSTANT,
        {"lat": 32, "lon": -40.25, "Energy_restante": "Infinity"},
    ),
    *(
        ("energy", _MIDNIGHT, {"lat": zero, "lon": 0, "Energy_restante": 1})
        for zero in (0.0, -0.0)
    ),
    (
        "screenings",
        _MIDNIGHT,
        _PATIENT | {"ville": "  ÉCRIN\t", "lat": 31.5, "lon": None},
    ),
    ("screenings", _MIDNIGHT, _PATIENT | {"thickness": -300}),
    (
        "consults",
        _MIDNIGHT,
        _PATIENT | {"user": {"id": [1]}, "lat": "north", "lon": True},
    ),
    ("consults", _MIDNIGHT, {}),
    ("reviews", _MIDNIGHT, {"_id": "", "overall": 3.5, "summary": "good GOOD good"}),
    ("reviews", _MIDNIGHT, {"_id": "", "overall": "5"}),
    ("reviews", _BEFORE_EPOCH, {"_id": "no-underscore", "overall": 4}),
    *((topic, _MIDNIGHT, {"lat": None}) for topic in ("", "007", "a/b=c")),
]
_MALFORMED_PAYLOADS = [None, None, b"", b"\xff\xfe", b"[]", b'{"lat":1,"lon":2']
_PAYLOADS = [
    *(
        (topic, sent, json.dumps(fields).encode())
        for topic, sent, fields in _MESSAGES * 2
    ),
    *(
        (topic, _MIDNIGHT, payload)
        for topic in ("trips", "consults")
        for payload in _MALFORMED_PAYLOADS
    ),
]
_RESULT_PAYLOADS = [
    ("scored", b'{"prediction":-1}'),
    ("Scored", b'{"prediction":2}'),
    ("scored", None),
]
_NUMBERED_LINES = [
    (feed, f"odd-{feed}.csv", line_no, text)
    for feed, lines in _CSV_LINES.items()
    for line_no, text in enumerate(lines, 1)
]

EDGE_CASE_ROWS = {
    "trips": [
        (None, None, None, None),
        (_BEFORE_EPOCH, 0.0, 0.0, ""),
        (datetime(1500, 3, 1, tzinfo=UTC), -0.0, 0.0, " "),
        (_MIDNIGHT, nan, inf, "～"),
        (_MIDNIGHT, 33.4, -inf, "\U0001f695"),
        *[(_LAST_INSTANT, 33.4, -41.7, 'line\nbreak "quoted"')] * 20_000,
    ],
    "biopsies": [
        (None, *[None] * 10),
        (-7, 1, 1, 1, 1, 1, " 1e1 ", 1, 1, 1, None),
        (-(2**63), 0, 12, 1, 1, 1, "3", 1, 1, 1, 3),
        *(
            (1, 1, 1, 1, 1, 1, bnuc, 1, 1, 1, 2)
            for bnuc in ("", "3d", "Infinity", "\t3", "0x3")
        ),
    ],
    "energy_readings": [
        *(
            (day, 1.0, 2.0, 0.0, 3.0)
            for day in ("29-02-24", "29/02/24", "29-02-23", "31-12-99")
        ),
        *(
            (day, 1.0, 2.0, 0.0, 3.0)
            for day in ("01-02/24", "1-02-24", "01-02-24\n", None)
        ),
        *(("01-02-24", zero, 2.0, 1.0, 3.0) for zero in (0.0, -0.0)),
        ("01-02-24", 1.0, 2.0, -inf, 3.0),
        ("01-02-24", 1.0, 2.0, 4.0, nan),
    ],
    "reviews": [
        ("no-underscore", nan, None, None),
        ("_PX7Q4K2Z", 5.0, "goo", "d GREATK gréat"),
        ("!first", -inf, "", "bad " * 50),
    ],
    "csv_lines": [(_FIRST_ID + n, *line) for n, line in enumerate(_NUMBERED_LINES)],
    "review_lines": [
        (_FIRST_ID + n, "odd.json", n + 1, text)
        for n, text in enumerate(["", ' {"overall":4} \\u00e9 é', '{"overall":"NaN"}'])
    ],
    "topic_messages": [
        (_FIRST_ID + n, topic, 0, 2**40 + 3 * n, sent, None, payload)
        for n, (topic, sent, payload) in enumerate(_PAYLOADS)
    ],
    "result_messages": [
        (_FIRST_ID + n, "trips", _FIRST_ID + n % 4, outcome, 0, _BEFORE_EPOCH, payload)
        for n, (outcome, payload) in enumerate(_RESULT_PAYLOADS * 5)
    ],
}


def write_with_edge_case_rows(source_dir: str, output_dir: Path) -> str:
    """Copy each table as two Parquet part files and add a third with the edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        midpoint = len(table) // 2
        parts = [
            table[:midpoint],
            table[midpoint:],
            pa.Table.from_pylist(records, table.schema),
        ]
        (output_dir / f"{name}.parquet").mkdir()
        for index, part in enumerate(parts):
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{index}.parquet"
            )
    return _copy_models(source_dir, output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return _copy_models(source_dir, output_dir)


def _copy_models(source_dir: str, output_dir: Path) -> str:
    for path in Path(source_dir).glob("*_models.parquet"):
        shutil.copyfile(path, output_dir / path.name)
    return str(output_dir)
