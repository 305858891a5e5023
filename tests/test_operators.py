"""Tests for the DataFrame operators against brute-force results on small inputs."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import desc

from scoreyard.layouts import ENERGY
from scoreyard.operators import preparation
from scoreyard.operators.array_sums import collect_sums
from scoreyard.operators.binning import compute_quantile_bins
from scoreyard.operators.indexing import (
    apply_index,
    get_majority_class,
    build_frequency_index,
)
from scoreyard.operators.lookup import limit_by_key, filter_matching_rows
from scoreyard.operators.ordering import (
    get_latest_per_key,
    with_running_totals,
    get_top_n_per_group,
)
from scoreyard.operators.quarantine import (
    OnInvalid,
    flag_invalid_records,
    quarantine_lines,
)
from scoreyard.operators.shaping import create_small_df, repartition_if_needed
from scoreyard.operators.splitting import (
    split_at_random,
    split_by_key,
    train_test_weights,
)
from scoreyard.sources.csv_records import parse_csv
from scoreyard.storage.tables import read_table
from tests.samples import make_numbered_lines, collect_tuples, values


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 2, None),
        ("a", 1, 1, "y"),
        (None, None, None, "z"),
    ]
    df = create_small_df(spark, rows, "key string, time int, id int, text string")
    assert set(collect_tuples(get_latest_per_key(df, ["key"], ["time", "id"]))) == {
        rows[1],
        rows[3],
    }


def test_top_n_per_group_returns_highest_ranked_rows(spark):
    df = create_small_df(spark, [(1, 5), (1, 7), (1, 6), (2, 1)], "g int, x int")
    top_df = get_top_n_per_group(df, "g", [desc("x")], 2, "place")
    assert set(collect_tuples(top_df)) == {(1, 7, 1), (1, 6, 2), (2, 1, 1)}


def test_running_totals_span_range_partitions_of_skewed_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [(rng.choice([0, 1, 1, 1, 1, 2]), n, rng.randrange(9)) for n in range(300)]
    df = create_small_df(session, rows, "g int, n int, amount int")

    def expected_total(group, max_n):
        return sum(amount for g, n, amount in rows if g == group and n <= max_n)

    result_df = with_running_totals(df, ["g"], ["n"], ["amount"])
    assert sorted(collect_tuples(result_df, "n", "amount_so_far", "amount_total")) == [
        (n, expected_total(g, n), expected_total(g, math.inf)) for g, n, _ in rows
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 140, 10_000])
def test_frequency_index_matches_string_indexer_at_any_broadcast_limit(
    spark, max_broadcast_bytes
):
    bases = ["b"] * 5 + ["a", "B", "", "é", "a ", "c"] * 2 + ["d", None]
    df = create_small_df(spark, [(base,) for base in bases], "base string")
    labels = StringIndexer(inputCol="base").fit(df).labels

    indexed_df = apply_index(
        df, "base", build_frequency_index(df, "base"), "no", max_broadcast_bytes
    )

    assert Counter(collect_tuples(indexed_df)) == Counter(
        (base, None if base is None else labels.index(base)) for base in bases
    )


@pytest.mark.parametrize(
    ("classes", "expected"), [([0, 1, 1], 1.0), ([0, 1], 0.0), ([], 0.0)]
)
def test_majority_class_is_zero_on_tie(spark, classes, expected):
    assert (
        get_majority_class(
            create_small_df(spark, [(c,) for c in classes], "c int"), "c"
        )
        == expected
    )


@pytest.mark.parametrize("row_key", [None, "id"])
def test_random_split_respects_weights_and_seed(spark, row_key):
    def get_split_labels(seed):
        weights = {"a": 3, "none": 0, "b": 1}
        return values(
            split_at_random(spark.range(20_000), weights, seed, row_key), "split"
        )

    assert get_split_labels(1) == get_split_labels(1) != get_split_labels(2)
    assert Counter(get_split_labels(1)) == pytest.approx(
        {"a": 15_000, "b": 5_000}, abs=245
    )


def test_split_with_row_key_is_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        set(
            collect_tuples(
                split_at_random(
                    spark.range(0, 500, 1, n), train_test_weights(0.7), 5043, "id"
                )
            )
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


@pytest.mark.parametrize("shares", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_invalid_split_weights_are_rejected(spark, shares):
    with pytest.raises(ValueError, match="shares"):
        split_at_random(spark.range(1), shares, 0)


def test_split_by_key_is_reproducible_outside_spark(spark):
    keys = [*range(-20, 20), 2**63 - 1]
    buckets = [
        int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 10_000 for key in keys
    ]
    df = create_small_df(spark, [(key,) for key in [None, *keys]], "key bigint")
    assert collect_tuples(
        split_by_key(df, "key", train_test_weights(0.7)), "bucket", "split"
    ) == [
        (None, None),
        *((bucket, "train" if bucket < 7000 else "test") for bucket in buckets),
    ]


def test_conform_to_schema_resolves_columns_by_name(spark):
    df = create_small_df(spark, [(1, "x", 2)], "B int, a string, extra int")
    conformed_df = preparation.conform_to_schema(df, "a string, b double")
    assert collect_tuples(
        preparation.require_schema(conformed_df, "a string, b double")
    ) == [("x", 1.0)]
    with pytest.raises(preparation.SchemaMismatch, match="missing"):
        preparation.conform_to_schema(df, "c int")
    with pytest.raises(preparation.SchemaMismatch, match="expected"):
        preparation.require_schema(conformed_df, "b double, a string")


def test_cleaning_drops_missing_casts_invalid_to_null_and_recodes_null_as_one(spark):
    rows = [(" 3 ", 2), ("?", 2), (None, 2), ("junk", 4), ("1", None)]
    filtered_df = preparation.drop_missing(
        create_small_df(spark, rows, "x string, code int"), "x", "?"
    )
    recoded_df = preparation.recode_binary(
        preparation.cast_to_double(filtered_df), "code", 2, "class"
    )
    assert collect_tuples(recoded_df) == [
        (3.0, 2.0, 0.0),
        (None, 4.0, 1.0),
        (1.0, None, 1.0),
    ]
    assert {spark_type for _, spark_type in recoded_df.dtypes} == {"double"}


def test_assemble_features_keeps_skips_or_raises_on_invalid_rows(spark):
    rows = [(0.0, None, 2), (math.nan, "x", 2), (1.0, "x", None)]
    df = create_small_df(spark, rows, "a double, note string, b int")
    feature_cols = preparation.feature_columns(df.schema, excluded=["note", "absent"])

    def collect_features(policy):
        return values(
            preparation.assemble_features(df, feature_cols, policy), "features"
        )

    assert collect_features(OnInvalid.KEEP) == [[0.0, 2.0], None, None]
    assert collect_features(OnInvalid.SKIP) == [[0.0, 2.0]]
    with pytest.raises(PySparkException, match="no finite value for one of a, b"):
        collect_features(OnInvalid.ERROR)


def test_quarantine_records_raw_text_and_first_validation_error(spark, tmp_path):
    lines_df = make_numbered_lines(spark, ["day,1,2,3,4", "day,1,NaN,,4", "day,1,2,3"])
    flagged_df = flag_invalid_records(
        parse_csv(lines_df, ENERGY), ENERGY, required=["Energy_consomme"]
    )
    assert values(quarantine_lines(flagged_df, str(tmp_path)), "line_id") == [1]
    stored_df = read_table(spark, str(tmp_path)).orderBy("line_id")
    assert collect_tuples(stored_df, "outcome", "reason", "bad_field", "line_text") == [
        ("accepted", None, None, None),
        ("rejected", "bad_feature", "lon", "day,1,NaN,,4"),
        ("rejected", "missing_value", "Energy_consomme", "day,1,2,3"),
    ]


def test_quantile_bins_use_finite_values_per_column(spark):
    rows = [(float(n), 5.0 if n % 2 else math.inf, None) for n in range(1, 9)]
    df = create_small_df(spark, rows, "a double, b double, c double")
    bins_df = compute_quantile_bins(df, df.columns, 4).orderBy("feature", "boundary_no")
    assert (
        collect_tuples(bins_df, "feature", "boundary")
        == [("a", 2), ("a", 4), ("a", 6)] + [("b", 5)] * 3
    )


@pytest.mark.parametrize("n_rows", [0, 25_000])
def test_collect_sums_aggregates_across_batches_and_partitions(spark, n_rows):
    def count_and_sum(columns):
        return np.array([[len(columns[0]), columns[0].sum()]], float)

    sums = collect_sums(spark.range(0, n_rows, 1, 2), count_and_sum, (1, 2))
    assert sums.tolist() == [[n_rows, sum(range(n_rows))]]


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(9, numPartitions=1)
    partitioned_df = spark.range(9, numPartitions=parallelism)
    assert (
        repartition_if_needed(single_partition_df).rdd.getNumPartitions() == parallelism
    )
    assert repartition_if_needed(partitioned_df) is partitioned_df


def test_lookup_applies_filter_before_limit(spark):
    rows = [("d_x", 5.0), ("a_y", 5.0), ("c_x", 5.0), ("b_x", 4.0), ("e_x", 5.0)]
    df = create_small_df(spark, rows, "key string, stars double")
    matched_df = filter_matching_rows(df, equal={"stars": 5}, like={"key": "%x"})
    assert sorted(values(limit_by_key(matched_df, "key", 2), "key")) == ["c_x", "d_x"]
    assert limit_by_key(matched_df, "key", 9).count() == 3
    assert limit_by_key(matched_df.limit(0), "key", 2).isEmpty()
