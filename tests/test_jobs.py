"""Tests for the batch jobs' side outputs, tie-breaking and edge cases.

All rows are synthetic, including the malformed ones.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from scoreyard.jobs import biopsies, energy, reviews, trips
from scoreyard.layouts import ENERGY
from scoreyard.models.store import load_model, load_notes, save_model
from scoreyard.operators.shaping import create_small_df
from scoreyard.sources.warehouse import SCHEMAS
from scoreyard.storage.tables import read_table
from scoreyard.training.boosting import BoostingParams
from tests.samples import (
    SENTIMENT_MODEL,
    STUMP_MODEL,
    ZONE_MODEL,
    make_meter_message,
    make_numbered_lines,
    collect_tuples,
    values,
)

HISTORY_SCHEMA = f"{SCHEMAS['energy_readings']}, row_id bigint"


def test_only_malformed_trips_retain_raw_text(spark, tmp_path):
    trips.load_trips(
        make_numbered_lines(spark, [",1,2,B", ",north,2,B"]), str(tmp_path)
    )
    stored_df = read_table(spark, str(tmp_path)).orderBy("line_no")
    assert collect_tuples(stored_df, "lon", "raw_text") == [
        (2.0, None),
        (2.0, ",north,2,B"),
    ]


def test_top_bases_breaks_ties_by_code_point(spark):
    bases = ["\U0001f695", "\uff5e", "a", "B", None]
    trips_df = create_small_df(
        spark, [(None, 0, 0, base) for base in bases], SCHEMAS["trips"]
    )
    assert sorted(
        collect_tuples(
            trips.get_top_bases(trips_df, ZONE_MODEL), "place", "base", "share"
        )
    ) == [
        (1, "B", 0.25),
        (2, "a", 0.25),
        (3, "\uff5e", 0.25),
    ]


@pytest.mark.parametrize(
    ("codes", "benign_label"), [([2, 4], 0.0), ([2, 4, None], 1.0)]
)
def test_training_set_assigns_label_zero_to_majority_class(
    spark, tmp_path, codes, benign_label
):
    rows = [(7, 1, 2, 3, 4, 5, " 6 ", 7, 8, 9, code) for code in codes]
    rows += [(7, 1, 2, 3, 4, 5, "?", 7, 8, 9, 2)] * 3

    history_df = create_small_df(spark, rows, SCHEMAS["biopsies"])
    training_df = biopsies.prepare_training_set(history_df, str(tmp_path))

    label_mapping = {(0.0, benign_label), (1.0, 1 - benign_label)}
    assert set(collect_tuples(training_df, "malignant", "label")) == label_mapping
    assert set(collect_tuples(read_table(spark, f"{tmp_path}/labels"))) == label_mapping
    assert [list(row.features) for row in training_df.collect()] == [
        [*range(1, 10)]
    ] * len(codes)


def test_holdout_records_do_not_affect_saved_model(spark, tmp_path):
    def train(name, labels):
        lines_df = make_numbered_lines(
            spark, [f",1,2,{n % 5},{label}" for n, label in enumerate(labels)]
        )
        model_path = f"{tmp_path}/{name}/model"
        params = replace(energy.TRAIN_PARAMS, n_trees=2)
        scored_df = energy.train_consumption_model(
            lines_df, model_path, f"{tmp_path}/{name}", params
        )
        return values(scored_df.orderBy("line_id"), "split"), load_model(
            spark, model_path
        )

    splits, model = train("first", range(40))
    altered_labels = [n if split == "train" else 1000 for n, split in enumerate(splits)]
    assert 1000 in altered_labels
    assert train("second", altered_labels) == (splits, model)


def test_promotes_better_challenger_and_records_rmse(spark, tmp_path):
    history_df = create_small_df(
        spark, [(None, 1, 2, 5, 3, n) for n in range(30)], HISTORY_SCHEMA
    )
    save_model(spark, STUMP_MODEL, str(tmp_path))
    comparison_df = energy.retrain_and_promote_if_better(
        history_df, str(tmp_path), BoostingParams(n_trees=1)
    )
    assert collect_tuples(comparison_df.drop("n_test")) == [
        ("incumbent", 1, False),
        ("challenger", 0, True),
    ]
    assert set(
        values(load_model(spark, str(tmp_path)).score(history_df, ENERGY), "prediction")
    ) == {3}
    assert load_notes(spark, str(tmp_path))["rmse"] == 0


def test_monthly_consumption_normalizes_dates_and_drops_exact_duplicates(spark):
    days = ["31-01-24", "31-01-24", "31/01/24", "01-01-24", "32-01-24"]
    readings_df = create_small_df(
        spark, [(day, 1, 2, 5, 3) for day in days], SCHEMAS["energy_readings"]
    )
    assert collect_tuples(
        energy.aggregate_monthly_consumption(readings_df, STUMP_MODEL)
    ) == [(1, 2, date(2024, 1, 1), 3, 2, 9, 6)]


def test_days_left_is_null_when_predicted_consumption_is_zero(spark, log, tmp_path):
    log.send(make_meter_message(5))
    zero_model = replace(STUMP_MODEL, tree_weights=[0.0])
    path = f"{tmp_path}/forecasts"
    energy.keep_site_forecasts(
        spark, log.subscription(), zero_model, path
    ).awaitTermination()
    assert values(energy.forecast_table(spark, path).read(), "days_left") == [None]


def test_review_upsert_is_idempotent(spark, log, tmp_path):
    existing_df = create_small_df(
        spark, [(key, 5, "good", None) for key in "ab"], SCHEMAS["reviews"]
    )
    table = reviews.review_table(spark, f"{tmp_path}/reviews")
    log.send({"_id": "b", "reviewText": "bad"}, {"_id": "c"}, {"summary": "no key"})
    reviews.store_reviews(existing_df, SENTIMENT_MODEL, table)
    for _ in range(2):
        reviews.upsert_messages(log.broker.read(spark), SENTIMENT_MODEL, table)
        merged_df = table.read().orderBy("review_key")
        assert collect_tuples(merged_df, "origin", "summary", "prediction") == [
            ("kept", "good", 1),
            ("updated", None, 0),
            ("inserted", None, 1),
        ]


def test_review_lookup_matches_product_code_literally_and_sorts_by_key(spark):
    rows = [(key, 5, None, None) for key in ("zA_1", "xA_1", "AB1", "a_1", "A_1")]
    matched_df = reviews.find_five_star_reviews(
        create_small_df(spark, rows, SCHEMAS["reviews"]), "A_"
    )
    assert values(
        reviews.score_first_reviews(matched_df, SENTIMENT_MODEL, 2), "review_key"
    ) == ["A_1", "xA_1"]
