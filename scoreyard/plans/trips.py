"""Plans for ride pickup data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from scoreyard.jobs import trips as jobs
from scoreyard.layouts import TRIP
from scoreyard.models import ClusterModel
from scoreyard.models.store import load_model
from scoreyard.operators.indexing import apply_index, build_frequency_index
from scoreyard.operators.splitting import split_at_random, train_test_weights
from scoreyard.plans.inputs import (
    parse_results,
    load_released_model,
    load_released_models,
    build_replay_subscription,
)
from scoreyard.reports import clusters as reports
from scoreyard.sources.warehouse import load_feed, load_table, with_row_id
from scoreyard.storage.scratch import new_run_folder
from scoreyard.storage.tables import write_table
from scoreyard.streaming.brokers import FolderBroker
from scoreyard.streaming.live_tables import read_outcome, read_totals

CANDIDATE_ZONE_COUNTS = (4, 8, 12, 16, 20)


def load_trip_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Load the trip feed into a typed table, keeping and flagging malformed records."""
    trips = jobs.load_trips(
        load_feed(spark, tables, "trips"), f"{new_run_folder(spark)}/trips"
    )
    return trips.select("line_id", "dt", "lat", "lon", "base", "malformed")


def index_trip_bases(spark: SparkSession, tables: str) -> DataFrame:
    """Index dispatch bases by descending frequency and write the trips with their base index."""
    run_dir = new_run_folder(spark)
    trips = load_table(spark, tables, "trips")
    index = write_table(build_frequency_index(trips, "base"), f"{run_dir}/index")
    write_table(apply_index(trips, "base", index, "base_index"), f"{run_dir}/trips")
    return index.select("value", "n_rows", "index").toDF(
        "base", "n_trips", "base_index"
    )


def split_trips_random(spark: SparkSession, tables: str) -> DataFrame:
    """Write the trips with a random 70/30 train/test split."""
    trips = with_row_id(load_table(spark, tables, "trips"), tables)
    split_trips = split_at_random(
        trips, train_test_weights(jobs.TRAIN_FRACTION), jobs.SEED, row_key="row_id"
    )
    return write_table(
        split_trips.drop("row_id"), f"{new_run_folder(spark)}/trips", ["split"]
    )


def publish_trips_as_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each trip as JSON and return the messages read back from the topic."""
    broker = FolderBroker(f"{new_run_folder(spark)}/log")
    jobs.publish_trips(load_table(spark, tables, "trips"), broker, "trips")
    consumed = parse_results(
        broker.read(spark), "dt string, lat double, lon double, base string"
    )
    return consumed.select(col("dt").alias("dt_text"), "lat", "lon", "base", "value")


def train_trip_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a 20-zone model on the trip feed; return each valid row's split and zone."""
    run_dir = new_run_folder(spark)
    assignments = jobs.train_zones(
        load_feed(spark, tables, "trips"), f"{run_dir}/model", run_dir
    )
    return assignments.select(
        "line_id", "split", "cluster_no", "centre_lat", "centre_lon"
    )


def train_and_serve_trip_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a four-zone model on the trip feed, then use it to score the trip topic."""
    run_dir = new_run_folder(spark)
    model_path = f"{run_dir}/model"
    output_broker = FolderBroker(f"{run_dir}/output")
    lines = load_feed(spark, tables, "trips")
    subscription = build_replay_subscription(tables, ["trips"], run_dir)
    jobs.train_and_serve_zones(
        lines, model_path, run_dir, subscription, output_broker, "zoned"
    ).awaitTermination()
    scored_messages = output_broker.read(spark, ["zoned"])
    pickup_time = timestamp_micros(col("headers.pickup_micros").cast("bigint")).alias(
        "dt"
    )
    centre_cols = load_model(spark, model_path, ClusterModel).centre_columns(
        "prediction"
    )
    return parse_results(
        scored_messages, "lat double, lon double, base string, prediction int"
    ).select(
        "msg_id", pickup_time, "lat", "lon", "base", "prediction", *centre_cols, "value"
    )


def choose_trip_cluster_count(spark: SparkSession, tables: str) -> DataFrame:
    """Fit models with 4 to 20 zones on all trips and return their centres and costs."""
    return jobs.compare_zone_counts(
        load_table(spark, tables, "trips"), CANDIDATE_ZONE_COUNTS
    )


def refine_trip_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Refine the released 20-zone model on all trips, save it, and return its centres and costs."""
    trips = _load_located_trips(spark, tables)
    model = jobs.refresh_zones(
        trips, _load_zone_model(spark, tables), f"{new_run_folder(spark)}/model"
    )
    profile = _rename_points_to_trips(reports.profile_clusters(trips, [model], TRIP))
    return profile.select("cluster_no", "centre_lat", "centre_lon", "n_trips", "cost")


def assign_trip_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Write every trip with its zone and its distance to the zone's centre."""
    trips = load_table(spark, tables, "trips")
    return jobs.assign_zones(
        trips, _load_zone_model(spark, tables), f"{new_run_folder(spark)}/trips"
    )


def serve_trip_clusters_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """Score the trip stream with the four-zone model and write each message to a table once."""
    run_dir = new_run_folder(spark)
    model = load_released_model(spark, tables, ClusterModel, "trips_k4")
    subscription = build_replay_subscription(tables, ["trips"], run_dir)
    table_path = f"{run_dir}/trips"
    jobs.store_zoned_messages(spark, subscription, model, table_path).awaitTermination()
    return read_outcome(spark, table_path).select(
        "msg_id", "dt", "lat", "lon", "base", "cluster_no"
    )


def stream_cluster_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the trip topic into a live table of pickup counts per hour and zone."""
    run_dir = new_run_folder(spark)
    model = _load_zone_model(spark, tables)
    subscription = build_replay_subscription(tables, ["trips"], run_dir)
    table_path = f"{run_dir}/counts"
    jobs.keep_hourly_counts(spark, subscription, model, table_path).awaitTermination()
    return read_totals(spark, table_path, jobs.HOURLY_COUNTS_KEY)


def flag_unusual_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Publish alerts for streamed pickups outside their zone's historical p99 radius."""
    run_dir = new_run_folder(spark)
    model = _load_zone_model(spark, tables)
    radii = jobs.compute_percentile_radii(load_table(spark, tables, "trips"), model)
    subscription = build_replay_subscription(tables, ["trips"], run_dir)
    output_broker = FolderBroker(f"{run_dir}/output")
    alerts = jobs.build_pickup_outlier_alerts(
        subscription.messages(spark), model, radii, "alerts"
    )
    subscription.publish(alerts, output_broker).awaitTermination()
    schema = "lat double, lon double, base string, cluster_no int, distance double, radius double"
    return parse_results(output_broker.read(spark, ["alerts"]), schema).drop(
        "headers", "value"
    )


def trip_cluster_hourly_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate trip demand by zone, weekday and hour."""
    return jobs.aggregate_weekly_demand(
        load_table(spark, tables, "trips"), _load_zone_model(spark, tables)
    )


def top_bases_per_cluster(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three dispatch bases in each zone by trip count."""
    return jobs.get_top_bases(
        load_table(spark, tables, "trips"), _load_zone_model(spark, tables), n=3
    )


def farthest_places_per_cluster(spark: SparkSession, tables: str) -> DataFrame:
    """Return each zone's ten farthest pickup locations to spot bad coordinates or missing zones."""
    trips = _load_located_trips(spark, tables)
    model = _load_zone_model(spark, tables)
    return _rename_points_to_trips(
        reports.find_farthest_locations(trips, model, TRIP, n=10)
    )


def cluster_radius_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each zone's p50, p90 and p99 radii for use as pickup outlier thresholds."""
    trips = _load_located_trips(spark, tables)
    model = _load_zone_model(spark, tables)
    return _rename_points_to_trips(
        reports.compute_radius_percentiles(trips, model, TRIP, [50, 90, 99])
    )


def trip_cluster_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each released cluster's centre, trip count, mean position and cost."""
    trips = _load_located_trips(spark, tables)
    models = load_released_models(spark, tables, ClusterModel)
    return _rename_points_to_trips(
        reports.profile_clusters(trips, models, TRIP).drop("model_no")
    )


def trip_cluster_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean silhouette score of each released cluster model on the trips."""
    trips = _load_located_trips(spark, tables)
    models = load_released_models(spark, tables, ClusterModel)
    return reports.compute_mean_silhouette(trips, models, TRIP)


def trip_cluster_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Map the previous release's zones to their current successors based on trip reassignments."""
    old_model, new_model = load_released_models(
        spark, tables, ClusterModel, ["trips_k20_prior", "trips_k20"]
    )
    trips = _load_located_trips(spark, tables)
    return _rename_points_to_trips(
        reports.compute_cluster_migration(trips, old_model, new_model, TRIP)
    )


def _load_zone_model(spark: SparkSession, tables: str) -> ClusterModel:
    return load_released_model(spark, tables, ClusterModel, "trips_k20")


def _load_located_trips(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.filter_valid_coordinates(load_table(spark, tables, "trips"))


def _rename_points_to_trips(report: DataFrame) -> DataFrame:
    return report.withColumnRenamed("n_points", "n_trips")
