"""Tests for reading files and parsing CSV and JSON. The malformed inputs are synthetic."""

from __future__ import annotations

import gzip
import math
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from scoreyard.layouts import BIOPSY, TRIP
from scoreyard.operators.shaping import create_small_df, union_all
from scoreyard.sources.csv_records import infer_column_types, parse_by_header, parse_csv
from scoreyard.sources.json_records import json_keys, parse_json
from scoreyard.sources.lines import read_lines
from scoreyard.sources.warehouse import load_table, with_row_id
from tests.samples import make_numbered_lines, collect_tuples, values

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
NULL_TRIP = (None, None, None, None)


@pytest.mark.parametrize("max_broadcast_splits", [0, 1000])
def test_lines_are_numbered_across_splits_and_files(
    spark, tmp_path, max_broadcast_splits
):
    file_lines = {
        "a.csv": [f"a{n}" * (n % 5) for n in range(200)],
        "b.csv": ["é"],
        "c.gz": ["1", "2"],
    }
    (tmp_path / "a.csv").write_text("\r\n".join(file_lines["a.csv"]))
    (tmp_path / "b.csv").write_text("é\n")
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"1\n2\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    lines = sorted(
        collect_tuples(read_lines(session, str(tmp_path), max_broadcast_splits))
    )

    assert [line[0] for line in lines] == list(range(1, 204))
    assert [(Path(name).name, line_no, text) for _, name, line_no, text in lines] == [
        (name, line_no, text)
        for name in file_lines
        for line_no, text in enumerate(file_lines[name], 1)
    ]


def test_no_lines_are_lost_when_parallelism_changes(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(map(str, range(1, 5001))))
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    lines_df = read_lines(session, str(tmp_path))
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
    numbered_lines = sorted(collect_tuples(lines_df, "line_id", "line_no", "line_text"))
    assert numbered_lines == [(n, n, str(n)) for n in range(1, 5001)]


def test_invalid_csv_field_does_not_affect_other_fields(spark):
    cases = {
        "2024-01-01 00:00:00,1.5,-2,B1": (NEW_YEAR, 1.5, -2.0, "B1", False),
        '2024-01-01T00:00:00Z,"1", 2 ," a,""b"" "': (
            NEW_YEAR,
            1.0,
            2.0,
            ' a,"b" ',
            False,
        ),
        ',,"",': (*NULL_TRIP, False),
        ",Infinity,,back\\slash": (None, math.inf, None, "back\\slash", False),
        "2024-13-01 00:00:00,1,2,B1": (None, 1.0, 2.0, "B1", True),
        "2024-01-01 00:00:00,1": (NEW_YEAR, 1.0, None, None, True),
        ",1,2,B1,": (None, 1.0, 2.0, "B1", True),
        "dt,lat,lon,base": (None, None, None, "base", True),
        "#1": (*NULL_TRIP, True),
        "\t": (*NULL_TRIP, True),
        "\0,1,2,a￿b": (None, 1.0, 2.0, "a￿b", True),
        f',1,2,"{"," * 30_000}"': (None, 1.0, 2.0, "," * 30_000, False),
        ",1,2,B1" + "," * 30_000: (None, 1.0, 2.0, "B1", True),
    }
    parsed_df = parse_csv(make_numbered_lines(spark, ["", *cases, "  "]), TRIP)
    assert collect_tuples(parsed_df, "dt", "lat", "lon", "base", "malformed") == list(
        cases.values()
    )


def test_only_first_line_is_treated_as_header(spark):
    lines_df = make_numbered_lines(spark, ["id,thickness", "7,?,2", "id,thickness"])
    parsed_df = parse_csv(lines_df, BIOPSY, header=True)
    assert collect_tuples(
        parsed_df, "line_no", "sample_id", "thickness", "cell_size"
    ) == [
        (2, 7, None, 2.0),
        (3, None, None, None),
    ]


def test_inferred_column_type_widens_to_fit_all_values(spark):
    lines = ['a,"b,""c""",,d,e,f', '1,1,1,1,"1",', f'"2",{2**31},2.5,?, 2,"",surplus']
    lines_df = make_numbered_lines(spark, lines).union(
        make_numbered_lines(spark, [" ", "1"], "headless")
    )
    assert sorted(collect_tuples(infer_column_types(lines_df))) == [
        ("a", 1, "a", "int", 2),
        ("a", 2, 'b,"c"', "bigint", 2),
        ("a", 3, None, "double", 2),
        ("a", 4, "d", "string", 2),
        ("a", 5, "e", "double", 2),
        ("a", 6, "f", "string", 0),
    ]


def test_parse_by_header_merges_schemas_and_makes_column_names_unique(spark):
    lines_df = make_numbered_lines(spark, ["x.y,X.Y,,line_id,x.y", "1,,a,2,b"]).union(
        make_numbered_lines(spark, ["x.y,X.Y,other", "1.5,3,c"], "b")
    )
    parsed_df = parse_by_header(lines_df).orderBy("file_name")
    parsed_df = parsed_df.drop(*lines_df.columns, "malformed", "surplus_cells")
    assert parsed_df.columns == [
        "x.y",
        "X.Y_2",
        "column_3",
        "line_id_4",
        "x.y_5",
        "other",
    ]
    assert collect_tuples(parsed_df) == [
        (1.0, None, "a", 2, "b", None),
        (1.5, 3, None, None, None, "c"),
    ]


def test_parse_by_header_maps_columns_per_file_and_keeps_extra_fields(spark):
    files = {
        "a": ["id,size", "1,2", "3,4,resent,,5", "6"],
        "b": ["size,id", "8,7"],
        "c": ["", "9"],
    }
    lines_df = union_all(
        make_numbered_lines(spark, lines, name) for name, lines in files.items()
    )
    parsed_df = parse_by_header(lines_df).orderBy("file_name", "line_no")
    assert collect_tuples(parsed_df, "id", "size", "surplus_cells", "malformed") == [
        (1, 2, None, False),
        (3, 4, ["resent", "", "5"], True),
        (6, None, None, True),
        (7, 8, None, False),
        (None, None, ["9"], True),
    ]


def test_parse_by_header_raises_without_header(spark):
    with pytest.raises(ValueError, match="need a header"):
        parse_by_header(make_numbered_lines(spark, ["", "1,2"]))


def test_invalid_json_field_does_not_affect_other_fields(spark):
    cases = {
        ' {"dt":"2024-01-01 00:00:00","lat":1,"lon":2e1,"base":"\\u00e9"}': (
            NEW_YEAR,
            1,
            20,
            "é",
        ),
        "{}": NULL_TRIP,
        '{"lat":"1.5","lon":2,"dt":5}': (None, None, 2, None),
        '{"lat":{"lon":3},"lon":[1],"base":31.50}': (None, None, None, "31.5"),
        '{"lat":"-Infinity","lon":Infinity}': (None, -math.inf, math.inf, None),
        '{"lat":"+INF","lon":true,"base":{"a": [1, 2]}}': (
            None,
            None,
            None,
            '{"a":[1,2]}',
        ),
        '{"lat":-Infinity,"lon":"x","base":"+INF"}': (None, -math.inf, None, "+INF"),
        '{"lat":1e999,"lon":""}': (None, math.inf, None, None),
        '{"LAT":1,"lon":2,"other":{"lat":3}}': (None, None, 2, None),
        '{"lat":1,"lat":2,"lon":3,"lon":"x"}': (None, 2, None, None),
        '{"lat":1.5,"lon":{"a":1,"a":2}}': (None, 1.5, None, None),
        '{"lon":3,"lon":[{"b":{"a":1,"a":2},"lat":9}],"lat":"-INF"}': NULL_TRIP,
        '{"lat":1}{"lat":2} junk': (None, 1, None, None),
    }
    parsed_df = parse_json(make_numbered_lines(spark, list(cases)), TRIP, "line_text")
    assert collect_tuples(parsed_df, "dt", "lat", "lon", "base") == list(cases.values())
    assert all(values(parsed_df, "readable"))


def test_unparseable_payload_yields_null_fields(spark):
    payloads = [
        None,
        b"",
        b" ",
        b"junk",
        b"\xff\xfe",
        b"null",
        b"1",
        b'[{"lat":1}]',
        b"{'lat':1}",
    ]
    payloads += [b'{"lat":1,"lon":2', b'{"lat":1,"base":"cut', b'{"lat":"x","lon":2,']
    messages_df = create_small_df(
        spark, [(payload,) for payload in payloads], "payload binary"
    )
    assert set(collect_tuples(parse_json(messages_df, TRIP).drop("payload"))) == {
        (False, *NULL_TRIP)
    }
    assert values(messages_df, json_keys(col("payload"))) == [None] * len(payloads)


def test_keys_are_top_level_and_distinct(spark):
    payload = lit('{"a":null,"A":{"nested":1},"a":2} {"later":1}')
    assert values(spark.range(1), json_keys(payload)) == [["a", "A"]]


def test_row_ids_are_unique_for_duplicate_rows(spark, odd_tables):
    ids = values(with_row_id(load_table(spark, odd_tables, "trips")), "row_id")
    assert len(set(ids)) == len(ids)


def test_row_ids_are_unique_across_partitions_and_independent_of_table_path(
    spark, tmp_path
):
    df = spark.range(400, numPartitions=1).select(
        lit(0), (col("id") % 40).alias("part")
    )
    df.write.parquet(f"{tmp_path}/here", partitionBy="part")
    shutil.copytree(tmp_path / "here", tmp_path / "over there")
    original_ids, copied_ids = (
        set(values(with_row_id(spark.read.parquet(root), root), "row_id"))
        for root in (f"{tmp_path}/here", f"{tmp_path}/over there")
    )
    assert len(original_ids) == 400 and original_ids == copied_ids
