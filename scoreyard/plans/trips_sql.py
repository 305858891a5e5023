"""DuckDB reference queries for the expected results of the trip plans."""

from scoreyard.plans.inputs_sql import (
    LOCATED_TRIPS,
    TRIP_MESSAGES,
    assign_clusters,
    csv_lines,
    all_finite,
    to_utc,
    parse_timestamp,
    parse_double,
)

_ZONED = assign_clusters(LOCATED_TRIPS, "trips_k20")

TYPED_TRIPS = f"""
SELECT line_id, {parse_timestamp("cells[1]")} AS dt, {parse_double("cells[2]")} AS lat,
    {parse_double("cells[3]")} AS lon, cells[4] AS base,
    len(cells) != 4 OR (cells[1] IS NOT NULL AND dt IS NULL)
        OR (cells[2] IS NOT NULL AND lat IS NULL)
        OR (cells[3] IS NOT NULL AND lon IS NULL) AS malformed
FROM ({csv_lines("trips")})"""

BASE_INDEX = """
SELECT base, count(*) AS n_trips,
    (row_number() OVER (ORDER BY count(*) DESC, base) - 1)::DOUBLE AS base_index
FROM trips WHERE base IS NOT NULL GROUP BY base"""

PUBLISHED_TRIP_FIELDS = f"""
SELECT strftime({to_utc("dt")}, '%Y-%m-%dT%H:%M:%S.%gZ') AS dt_text, lat, lon, base FROM trips"""

TRIPS_WITH_ZONE = f"""
SELECT dt, lat, lon, base, cluster_no, sqrt(d2) AS distance FROM ({_ZONED})
UNION ALL
SELECT dt, lat, lon, base, NULL, NULL FROM trips WHERE NOT ({all_finite("lat", "lon")})"""

MESSAGES_WITH_ZONE = f"""
SELECT msg_id, dt, lat, lon, base, cluster_no FROM ({assign_clusters(TRIP_MESSAGES, "trips_k4")})"""

HOURLY_ZONE_COUNTS = f"""
SELECT to_timestamp(floor(epoch(dt) / 3600) * 3600) AS hour_start, cluster_no,
    count(*) AS n_trips, max(dt) AS last_pickup
FROM ({assign_clusters(TRIP_MESSAGES, "trips_k20")}) WHERE dt IS NOT NULL GROUP BY ALL"""

WEEKLY_ZONE_DEMAND = f"""
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY cluster_no) AS share
FROM (
    SELECT cluster_no, isodow({to_utc("dt")})::INT AS weekday,
        hour({to_utc("dt")})::INT AS hour_of_day, count(*) AS n_trips
    FROM ({_ZONED}) WHERE dt IS NOT NULL GROUP BY ALL
)"""

TOP_BASES = f"""
SELECT cluster_no,
    row_number() OVER (PARTITION BY cluster_no ORDER BY n_trips DESC, base)::INT AS place,
    base, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY cluster_no) AS share
FROM (
    SELECT cluster_no, base, count(*) AS n_trips FROM ({_ZONED}) WHERE base IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3"""

FARTHEST_PLACES = f"""
SELECT cluster_no,
    row_number() OVER (PARTITION BY cluster_no ORDER BY distance DESC, lat, lon)::INT AS rank_no,
    lat, lon, distance, n_trips
FROM (
    SELECT cluster_no, lat, lon, sqrt(d2) AS distance, count(*) AS n_trips
    FROM ({_ZONED}) GROUP BY ALL
)
QUALIFY rank_no <= 10"""

ZONE_PROFILES = f"""
WITH centres AS (
    SELECT model_name, (generate_subscripts(centres, 1) - 1)::INT AS cluster_no,
        unnest(centres) AS centre
    FROM cluster_models
)
SELECT model_name, cluster_no, centre[1] AS centre_lat, centre[2] AS centre_lon,
    count(d2) AS n_trips, avg(lat) AS mean_lat, avg(lon) AS mean_lon, coalesce(sum(d2), 0) AS cost
FROM centres LEFT JOIN ({assign_clusters(LOCATED_TRIPS, None)}) USING (model_name, cluster_no)
GROUP BY ALL"""

MEAN_SILHOUETTES = f"""
WITH points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS point_no FROM ({assign_clusters(LOCATED_TRIPS, None)})
), zones AS (
    SELECT model_name, cluster_no AS zone_no, count(*) AS n, avg(lat) AS mean_lat,
        avg(lon) AS mean_lon, var_pop(lat) + var_pop(lon) AS spread
    FROM points GROUP BY ALL
), gaps AS (
    SELECT *, (lat - mean_lat) ** 2 + (lon - mean_lon) ** 2 + spread AS gap
    FROM points JOIN zones USING (model_name)
), per_point AS (
    SELECT model_name, point_no, count(*) AS n_zones,
        min(gap * n / nullif(n - 1, 0)) FILTER (zone_no = cluster_no) AS a,
        min(gap) FILTER (zone_no != cluster_no) AS b
    FROM gaps GROUP BY model_name, point_no
)
SELECT model_name, coalesce(max(n_zones), 0)::INT AS n_clusters,
    avg(coalesce((b - a) / greatest(a, b), 0)) FILTER (n_zones > 1) AS silhouette
FROM cluster_models LEFT JOIN per_point USING (model_name) GROUP BY model_name"""

_OLD_ZONES = f"""
SELECT lat, lon, cluster_no AS old_cluster FROM ({assign_clusters(LOCATED_TRIPS, "trips_k20_prior")})"""

ZONE_MIGRATION = f"""
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY old_cluster) AS share,
    row_number() OVER (PARTITION BY old_cluster ORDER BY n_trips DESC, new_cluster) = 1
        AS is_successor
FROM (
    SELECT old_cluster, cluster_no AS new_cluster, count(*) AS n_trips
    FROM ({assign_clusters(_OLD_ZONES, "trips_k20")}) GROUP BY ALL
)"""


def _aggregate_trips_by_centre(centres_table: str) -> str:
    """Build SQL for the count, mean position and cost of trips grouped by nearest centre."""
    return f"""
    SELECT cluster_no, centre_lat, centre_lon, count(d2) AS n_trips, avg(lat) AS mean_lat,
        avg(lon) AS mean_lon, coalesce(sum(d2), 0) AS cost
    FROM {centres_table} LEFT JOIN (
        SELECT lat, lon, cluster_no,
            (lat - centre_lat) * (lat - centre_lat) + (lon - centre_lon) * (lon - centre_lon) AS d2
        FROM points, {centres_table}
        QUALIFY row_number() OVER (PARTITION BY point_no ORDER BY d2, cluster_no) = 1
    ) USING (cluster_no)
    GROUP BY ALL"""


_KMEANS_ITERATIONS = ", ".join(f"""centres_{iteration + 1} AS MATERIALIZED (
        SELECT cluster_no, coalesce(mean_lat, centre_lat) AS centre_lat,
            coalesce(mean_lon, centre_lon) AS centre_lon
        FROM ({_aggregate_trips_by_centre(f"centres_{iteration}")})
    )""" for iteration in range(5))

REFINED_CENTRES = f"""
WITH points AS MATERIALIZED (
    SELECT lat, lon, row_number() OVER () AS point_no FROM ({LOCATED_TRIPS})
), centres_0 AS (
    SELECT (generate_subscripts(centres, 1) - 1)::INT AS cluster_no,
        unnest(centres)[1] AS centre_lat, unnest(centres)[2] AS centre_lon
    FROM cluster_models WHERE model_name = 'trips_k20'
), {_KMEANS_ITERATIONS}
SELECT cluster_no, centre_lat, centre_lon, n_trips, cost FROM ({_aggregate_trips_by_centre("centres_5")})"""
