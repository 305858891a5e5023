"""Ride pickup jobs: cluster pickups into zones, assign trips to zones, and report on the zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, isnotnull, sqrt, when
from pyspark.sql.streaming import StreamingQuery

from scoreyard.functions.formulas import constant_array
from scoreyard.functions.numbers import is_finite
from scoreyard.functions.rows import item_at
from scoreyard.functions.times import utc_hour, utc_hour_start, utc_weekday
from scoreyard.jobs.records import store_and_split_records
from scoreyard.jobs.scorers import build_topic_scorer
from scoreyard.layouts import TRIP
from scoreyard.models import ClusterModel
from scoreyard.models.store import load_model, save_model
from scoreyard.operators.ordering import get_top_n_per_group
from scoreyard.operators.preparation import conform_to_schema, filter_finite_rows
from scoreyard.operators.quarantine import is_accepted, flag_invalid_records
from scoreyard.operators.shaping import create_small_df, repartition_if_needed
from scoreyard.operators.splitting import get_train_rows
from scoreyard.reports.clusters import profile_clusters, compute_radius_percentiles
from scoreyard.sources.csv_records import parse_csv
from scoreyard.sources.json_records import parse_json
from scoreyard.sources.warehouse import SCHEMAS
from scoreyard.storage.tables import write_table
from scoreyard.streaming.brokers import Broker
from scoreyard.streaming.live_tables import append_by_outcome, upsert_aggregates
from scoreyard.streaming.serving import (
    Scorer,
    to_messages,
    field_values,
    result_messages,
    serve,
    parse_valid_messages,
)
from scoreyard.streaming.subscriptions import Subscription
from scoreyard.training.clusters import fit_kmeans, fit_kmeans_for_each, refine_centres
from scoreyard.training.examples import NoTrainingRowsError

# Zone model settings: k for reports and for streaming, iterations, and the train/test split.
REPORT_ZONES = 20
LIVE_ZONES = 4
ITERATIONS = 5
TRAIN_FRACTION = 0.7
SEED = 5043

HOURLY_COUNTS_KEY = ("hour_start", "cluster_no")

_ZONE_COSTS_SCHEMA = "k int, cluster_no int, centre_lat double, centre_lon double, n_trips bigint, cost double"


def filter_valid_coordinates(trips: DataFrame) -> DataFrame:
    """Return the trips with finite coordinates, which can be assigned to a zone."""
    return filter_finite_rows(trips, TRIP.feature_columns)


def load_trips(lines: DataFrame, table: str) -> DataFrame:
    """Write CSV lines as typed trips. Corrupt rows are flagged `malformed` and keep `raw_text`."""
    raw_text = when(col("malformed"), col("line_text"))
    trips = parse_csv(lines, TRIP).withColumn("raw_text", raw_text).drop("line_text")
    return write_table(trips, table)


def publish_trips(trips: DataFrame, broker: Broker, topic: str) -> None:
    """Publish each trip as one JSON message."""
    broker.publish(
        to_messages(
            repartition_if_needed(conform_to_schema(trips, SCHEMAS["trips"])),
            TRIP,
            topic,
        )
    )


def train_zones(
    lines: DataFrame, model_path: str, output_path: str, k: int = REPORT_ZONES
) -> DataFrame:
    """Fit k-means on the training split of trip CSV lines, and save the model to `model_path`.

    Writes the `records` and `centres` tables under `output_path`. Returns every valid record with
    its `split`, its `cluster_no` and that zone's centre.
    """
    records = store_and_split_records(
        parse_csv(lines, TRIP), TRIP, output_path, TRAIN_FRACTION, SEED
    )
    model = fit_kmeans(
        get_train_rows(records), TRIP, f"trips_k{k}", k, SEED, ITERATIONS
    )
    save_model(lines.sparkSession, model, model_path)
    write_table(model.centre_table(lines.sparkSession), f"{output_path}/centres")
    return model.score(records, TRIP).select("*", *model.centre_columns())


def train_and_serve_zones(
    lines: DataFrame,
    model_path: str,
    output_path: str,
    subscription: Subscription,
    output_broker: Broker,
    topic: str,
    k: int = LIVE_ZONES,
) -> StreamingQuery:
    """Preview the records, run `train_zones`, then reload the saved model and start serving it.

    Restarting retrains and may renumber zones; `compute_cluster_migration` maps old to new.
    """
    spark = lines.sparkSession
    parse_csv(lines, TRIP).select(*TRIP.columns.values()).show(20)
    train_zones(lines, model_path, output_path, k)
    model = load_model(spark, model_path, ClusterModel)
    return serve(
        spark, subscription, build_topic_scorer("trips"), model, output_broker, topic
    )


def compare_zone_counts(trips: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Fit k-means on valid coordinates for each `k`, and return each zone's centre and cost."""
    points = filter_valid_coordinates(trips)
    try:
        models = fit_kmeans_for_each(points, TRIP, "trips", k_values, SEED, ITERATIONS)
    except NoTrainingRowsError:
        return create_small_df(trips.sparkSession, [], _ZONE_COSTS_SCHEMA)
    profile = profile_clusters(points, models, TRIP).withColumnRenamed(
        "n_points", "n_trips"
    )
    return conform_to_schema(
        profile.withColumn("k", item_at(k_values, "model_no")), _ZONE_COSTS_SCHEMA
    )


def refresh_zones(
    trips: DataFrame, model: ClusterModel, model_path: str
) -> ClusterModel:
    """Refine the cluster centres on `trips`, preserving cluster numbers, and save the model."""
    refreshed_model = refine_centres(
        filter_valid_coordinates(trips), model, TRIP, ITERATIONS
    )
    save_model(trips.sparkSession, refreshed_model, model_path)
    return refreshed_model


def assign_zones(trips: DataFrame, model: ClusterModel, table: str) -> DataFrame:
    """Write all trips with `cluster_no` and `distance` to its centre (null for invalid coordinates)."""
    has_valid_coordinates = is_finite(*TRIP.feature_columns)
    assigned = model.score(trips, TRIP).select(
        *trips.columns,
        when(has_valid_coordinates, col("cluster_no")).alias("cluster_no"),
        when(has_valid_coordinates, sqrt("squared_distance")).alias("distance"),
    )
    return write_table(assigned, table)


def store_zoned_messages(
    spark: SparkSession, subscription: Subscription, model: ClusterModel, table: str
) -> StreamingQuery:
    """Start appending each trip message once, with its zone or as rejected; see `read_outcome`."""
    flagged = flag_invalid_records(parse_json(subscription.messages(spark), TRIP), TRIP)
    zone = when(is_accepted(), col("cluster_no")).alias("cluster_no")
    assigned = model.score(flagged, TRIP).select(*flagged.columns, zone)
    return append_by_outcome(assigned, subscription, table)


def keep_hourly_counts(
    spark: SparkSession, subscription: Subscription, model: ClusterModel, table: str
) -> StreamingQuery:
    """Start counting pickups per hour and zone; see `read_totals` and `HOURLY_COUNTS_KEY`."""
    trips = parse_valid_messages(subscription.messages(spark), TRIP.features_and("dt"))
    counts = (
        model.score(trips.filter(isnotnull("dt")), TRIP)
        .groupBy(utc_hour_start(col("dt")).alias("hour_start"), "cluster_no")
        .agg(count("*").alias("n_trips"), F.max("dt").alias("last_pickup"))
    )
    return upsert_aggregates(counts, subscription, table, HOURLY_COUNTS_KEY)


def compute_percentile_radii(
    trips: DataFrame, model: ClusterModel, percentile: int = 99
) -> list[float]:
    """Return the radius containing `percentile` percent of each zone's trips; 0.0 if it has none."""
    radii_df = compute_radius_percentiles(
        filter_valid_coordinates(trips), model, TRIP, [percentile]
    )
    radius_by_cluster = dict(radii_df.select("cluster_no", "radius").collect())
    return [
        radius_by_cluster.get(cluster_no, 0.0)
        for cluster_no in range(len(model.centres))
    ]


def build_pickup_outlier_alerts(
    messages: DataFrame, model: ClusterModel, radii: Sequence[float], topic: str
) -> DataFrame:
    """Build an alert on `topic` for each trip outside its zone's radius, plus dead-letter messages.

    See `compute_percentile_radii` for `radii`.
    """
    distance = sqrt("squared_distance")
    radius = constant_array(radii)[col("cluster_no")]
    alert_columns = {
        "cluster_no": col("cluster_no"),
        "distance": distance,
        "radius": radius,
    }
    scorer = Scorer(
        TRIP,
        (ClusterModel,),
        field_values(TRIP) | alert_columns,
        only_if=distance > radius,
    )
    return result_messages(messages, scorer, model, topic)


def aggregate_weekly_demand(trips: DataFrame, model: ClusterModel) -> DataFrame:
    """Count trips per zone, `weekday` and `hour_of_day`, with their `share` of the zone total."""
    dt = col("dt")
    zone_total = F.sum("n_trips").over(Window.partitionBy("cluster_no"))
    return (
        model.score(filter_valid_coordinates(trips).filter(dt.isNotNull()), TRIP)
        .groupBy(
            "cluster_no",
            utc_weekday(dt).alias("weekday"),
            utc_hour(dt).alias("hour_of_day"),
        )
        .agg(count("*").alias("n_trips"))
        .withColumn("share", col("n_trips") / zone_total)
    )


def get_top_bases(trips: DataFrame, model: ClusterModel, n: int = 3) -> DataFrame:
    """Return each zone's top `n` bases by trip count and their `share`, ignoring null bases."""
    counts = (
        model.score(filter_valid_coordinates(trips).filter(isnotnull("base")), TRIP)
        .groupBy("cluster_no", "base")
        .agg(count("*").alias("n_trips"))
    )
    # Broadcast one total per zone. A window would shuffle all of a zone's bases to a single task.
    totals = counts.groupBy("cluster_no").agg(F.sum("n_trips").alias("zone_trips"))
    return (
        get_top_n_per_group(counts, "cluster_no", [desc("n_trips"), "base"], n, "place")
        .join(broadcast(totals), "cluster_no")
        .withColumn("share", col("n_trips") / col("zone_trips"))
        .select("cluster_no", "place", "base", "n_trips", "share")
    )
