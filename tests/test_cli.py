"""End-to-end CLI tests starting from raw files. All records and messages are synthetic."""

from __future__ import annotations

import json
import re
import shlex

import pytest
from pyspark.ml.clustering import KMeans, KMeansModel

from scoreyard.cli import COMMANDS, build_parser, main
from scoreyard.layouts import MEASURES
from scoreyard.models.store import load_model, save_model
from scoreyard.operators.preparation import feature_vector
from scoreyard.storage.tables import read_table
from tests.samples import (
    LOGISTIC_MODEL,
    STUMP_MODEL,
    ZONE_MODEL,
    make_meter_message,
    make_patient_message,
    collect_tuples,
    values,
)

STREAM_ARGS = "--broker @/log --checkpoint @/checkpoint --until-caught-up"
OUTPUT_ARGS = "--output-broker @/output --output-topic out"


@pytest.fixture
def scoreyard(spark, tmp_path, capsys):
    """Run a CLI command with `@` expanded to `tmp_path` and return its stdout."""

    def run(command, status=0):
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
            == status
        )
        return capsys.readouterr().out

    return run


@pytest.fixture
def write(tmp_path):
    return lambda name, lines: (tmp_path / name).write_text("\n".join(lines))


@pytest.fixture
def results(spark, output):
    """Read the JSON payloads published to topic `out`, ordered by message ID."""

    def read():
        payloads = values(output.read(spark, ["out"]).orderBy("msg_id"), "payload")
        return [json.loads(payload) for payload in payloads]

    return read


def parse_printed_rows(text):
    """Parse printed tables into rows. Each has three border lines, with data after the second."""
    bodies = re.split(r"^\+[-+]+\n", text, flags=re.MULTILINE)[2::3]
    lines = [line for body in bodies for line in body.splitlines()]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.name, "--help"])
    assert f"scoreyard {command.name}" in capsys.readouterr().out


def test_trip_clustering_pipeline_end_to_end(
    spark, scoreyard, write, results, tmp_path
):
    write(
        "trips.csv",
        [*(f"2024-05-01 00:00:00,{n % 2 * 10},0,B" for n in range(20)), "junk"],
    )
    scoreyard("load trips --input @/trips.csv --table @/history")
    scoreyard("publish trips --input @/history --broker @/log --topic in")
    stdout = scoreyard(
        f"train-and-serve --input @/trips.csv --model @/model --output @/training --zones 2"
        f" {STREAM_ARGS} --topic in {OUTPUT_ARGS}"
    )
    assert len(parse_printed_rows(stdout)) == 20
    centroids = load_model(spark, f"{tmp_path}/model").centres
    assert [centroids[trip["prediction"]] for trip in results()] == [
        trip["features"]["values"] for trip in results()
    ]
    audit = parse_printed_rows(
        scoreyard(f"audit --broker @/log --topic in {OUTPUT_ARGS} --limit 1000")
    )
    assert [sum(int(row[column]) for row in audit) for column in range(2, 7)] == [
        21,
        20,
        1,
        0,
        0,
    ]

    scoreyard("retrain zones --history @/history --model @/model")
    scoreyard("score trips --history @/history --model @/model --table @/zoned")
    assert set(values(read_table(spark, f"{tmp_path}/zoned"), "distance")) == {
        0.0,
        None,
    }


def test_train_zones_prints_centroids_and_cost(scoreyard, write):
    write("trips.csv", [",1,2,B"] * 10)
    stdout = scoreyard(
        "train zones --input @/trips.csv --model @/model --output @/training"
    )
    centroid, *metrics = parse_printed_rows(stdout)
    assert centroid == ["0", "1.0", "2.0"]
    assert {split: cost for split, _, cost in metrics} == {
        "train": "0.0",
        "test": "0.0",
    }


@pytest.mark.parametrize("kind", ["logistic", "network"])
def test_served_positive_class_is_malignant_even_when_it_is_the_majority(
    spark, scoreyard, write, log, results, tmp_path, kind
):
    samples = [(9, 4), (8, 4), (1, 2)] * 10 + [("?", 2)]
    records = [f"1,{f'{level},' * 9}{code}" for level, code in samples]
    write("biopsies.csv", [f"id,{','.join(MEASURES)},class", *records])
    scoreyard(
        f"train {kind} --input @/biopsies.csv --model @/model --output @/training"
    )
    quarantined_df = read_table(spark, f"{tmp_path}/training/records").filter(
        "outcome = 'rejected'"
    )
    assert collect_tuples(quarantined_df, "line_no", "line_text") == [(32, records[-1])]

    serve_cmd = f"serve consults {STREAM_ARGS} --topic in --group g --model @/model {OUTPUT_ARGS}"
    log.send(make_patient_message(5, user="backlog"))
    scoreyard(serve_cmd)
    log.send(
        make_patient_message(9, user="D", nom_patient="N"), make_patient_message(1)
    )
    scoreyard(f"{serve_cmd} --withhold nom_patient")
    assert [
        (r.get("user"), r.get("nom_patient"), r["prediction"]) for r in results()
    ] == [
        ("D", None, 1),
        (None, None, 0),
    ]


def test_energy_model_training_retraining_and_backfill(
    spark, scoreyard, write, log, tmp_path
):
    write("meters.csv", [f"01-05-24,1,2,{n % 4},{n % 4 + 1}" for n in range(60)])
    stdout = scoreyard(
        "train trees --input @/meters.csv --model @/model --output @/training"
    )
    assert sorted(row[0] for row in parse_printed_rows(stdout)) == ["01-05-24"] * 5 + [
        "test",
        "train",
    ]
    scoreyard("load energy --input @/meters.csv --table @/history")
    scoreyard("retrain more-trees --history @/history --model @/model")
    comparison = scoreyard(
        "retrain trees-if-better --history @/history --model @/model"
    )
    assert [row[-1] for row in parse_printed_rows(comparison)] == ["true", "false"]
    assert len(load_model(spark, f"{tmp_path}/model").tree_weights) == 110

    log.send(make_meter_message(2), day=0)
    log.send(make_meter_message(3), day=1)
    scoreyard(
        "backfill --broker @/log --topic in --model @/model --table @/days --first-day 2024-07-02"
    )
    assert parse_printed_rows(scoreyard("show scored-days --table @/days")) == [
        ["2", "energy_trees_extended", "4.0", "2024-07-02"]
    ]


def test_review_pipeline_ingests_files_into_queryable_table(scoreyard, write):
    ratings = [("GOOD", 5, "great"), ("POOR", 1, "awful")] * 8
    lines = [
        json.dumps({"_id": f"{product}_{index}", "overall": stars, "reviewText": text})
        for index, (product, stars, text) in enumerate(ratings)
    ]
    write("reviews.json", lines)
    scoreyard(
        "train sentiment --input @/reviews.json --model @/model --output @/training"
    )
    scoreyard("publish lines --input @/reviews.json --broker @/log --topic in")
    assert lines[0] in scoreyard("peek --broker @/log --topic in")
    scoreyard(
        f"keep reviews {STREAM_ARGS} --topic in --model @/model --table @/reviews"
    )
    scoreyard(
        "merge-reviews --broker @/log --topic in --model @/model --table @/reviews"
    )

    stdout = scoreyard(
        "find-reviews --table @/reviews --equal overall=5 --like review_key=%OO%"
        " --fields review_key prediction --limit 2"
    )
    assert parse_printed_rows(stdout) == [["GOOD_0", "1.0"], ["GOOD_10", "1.0"]]
    assert sorted(
        parse_printed_rows(scoreyard("report-reviews by-product --table @/reviews"))
    ) == [
        ["GOOD", "8", "8", "8", "5.0", "8"],
        ["POOR", "8", "0", "8", "1.0", "8"],
    ]


def test_serve_all_starts_multiple_scorers_from_config(
    spark, scoreyard, write, log, tmp_path
):
    scorers = [
        ("energy", STUMP_MODEL, make_meter_message(50)),
        ("screenings", LOGISTIC_MODEL, make_patient_message(9)),
    ]
    path_keys = ("model", "output_broker", "checkpoint")
    config = []
    for kind, model, message in scorers:
        paths = {name: f"{tmp_path}/{kind}/{name}" for name in path_keys}
        topics = {"broker": log.broker.path, "topic": kind, "output_topic": "out"}
        config.append({"kind": kind, "start": "earliest"} | paths | topics)
        save_model(spark, model, paths["model"])
        log.send(message, topic=kind)
    write("scorers.json", [json.dumps(config)])
    scoreyard("serve-all --config @/scorers.json --until-caught-up")
    assert '"prediction":4.0' in scoreyard(
        "peek --broker @/energy/output_broker --topic out"
    )
    assert '"prediction":1.0' in scoreyard(
        "peek --broker @/screenings/output_broker --topic out"
    )


def test_unknown_config_key_is_usage_error(scoreyard, write, capsys):
    write("scorers.json", ['[{"knid": "trips"}]'])
    with pytest.raises(SystemExit, match="2"):
        scoreyard("serve-all --config @/scorers.json")
    assert "knid" in capsys.readouterr().err


def test_jobs_chain_through_folder_brokers(
    spark, scoreyard, write, log, results, tmp_path
):
    save_model(spark, ZONE_MODEL, f"{tmp_path}/model")
    write("trips.csv", [",0,1,B"])
    log.send(*[{"lat": 0, "lon": 3}] * 2, {"lat": 0, "lon": 1}, b"junk")
    common_args = (
        "--broker @/checked --topic in.valid --until-caught-up --model @/model"
    )
    scoreyard("load trips --input @/trips.csv --table @/history")
    scoreyard(f"drop-resends {STREAM_ARGS} --log @/unique")
    scoreyard(
        "validate --broker @/unique --checkpoint @/validating --until-caught-up --topic in=trips"
        " --output-broker @/checked"
    )
    scoreyard(
        f"alert {common_args} --checkpoint @/alerting --history @/history {OUTPUT_ARGS}"
    )
    scoreyard(f"follow-trips {common_args} --checkpoint @/following --table @/followed")
    assert [alert["distance"] for alert in results()] == [3]
    assert load_model(spark, f"{tmp_path}/model").centres[0] == [0, 2]


def test_imports_models_from_mllib_and_releases(spark, scoreyard, tables, tmp_path):
    features_df = spark.range(2, numPartitions=1).select(feature_vector(["id", "id"]))
    KMeans(k=2, seed=1).fit(features_df).save(f"{tmp_path}/mllib")
    scoreyard(
        "import-mllib --input @/mllib --name old --features lat lon --model @/zones"
    )
    assert sorted(load_model(spark, f"{tmp_path}/zones").centres) == [[0, 0], [1, 1]]

    release_args = f"--input {tables}/linear_models.parquet --name biopsy_logistic"
    scoreyard(f"import-release linear {release_args} --model @/model")
    scoreyard(
        f"score biopsies --history {tables}/biopsies.parquet --model @/model --table @/own"
    )
    scoreyard(f"run score_biopsies_logistic --tables {tables} --table @/planned")
    scored_df, plan_df = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("own", "planned")
    )
    assert values(scored_df, "margin") == values(plan_df, "margin")


def test_training_without_valid_records_fails_and_preserves_saved_model(
    spark, scoreyard, write, tmp_path, caplog
):
    save_model(spark, ZONE_MODEL, f"{tmp_path}/model")
    write("trips.csv", ["dt,lat,lon,base"])
    scoreyard(
        "train zones --input @/trips.csv --model @/model --output @/training", status=1
    )
    assert "no usable rows" in caplog.text
    assert load_model(spark, f"{tmp_path}/model") == ZONE_MODEL


def test_collects_and_repairs_results_and_exports_model(
    spark, scoreyard, write, tables, tmp_path
):
    save_model(spark, ZONE_MODEL, f"{tmp_path}/model")
    write("trips.json", ['{"lat":0,"lon":9}', '{"lat":9,"lon":0}', "junk"])
    paths = {name: f"{tmp_path}/{name}" for name in ("broker", "model", "checkpoint")}
    scorer = {"kind": "trips", "topic": "in", "output_topic": "out", "max_messages": 2}
    write(
        "all.json", [json.dumps([scorer | paths | {"output_broker": paths["broker"]}])]
    )
    scoreyard("publish lines --input @/trips.json --broker @/broker --topic in")
    collector_args = "--checkpoint @/collecting --table @/t --until-caught-up"
    scoreyard(f"serve-and-collect --config @/all.json {collector_args}")
    predictions = parse_printed_rows(scoreyard("show predictions --table @/t"))
    assert sorted(row[2] for row in predictions) == ["1.0", "2.0"]

    args = (
        f"--model in=@/model --kind in=trips --results {tables}/result_messages.parquet"
    )
    summary = parse_printed_rows(
        scoreyard(f"repair --broker @/broker {args} --table @/repaired")
    )
    assert summary == [["in", "rejected", "1"], ["in", "rescored", "2"]]

    scoreyard("export-mllib --model @/model --to @/export")
    assert len(KMeansModel.load(f"{tmp_path}/export").clusterCenters()) == 3
