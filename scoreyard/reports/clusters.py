"""Clustering evaluation metrics. Input points must have finite features.

Only partial aggregates per cluster are shuffled, never the raw points, and only a few rows per
centre are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from scoreyard.functions.formulas import constant_array, squared_distance
from scoreyard.functions.rows import item_at, explode_records
from scoreyard.layouts import Layout
from scoreyard.models import ClusterModel
from scoreyard.models.comparison import (
    model_name_column,
    score_models_wide,
    score_models_long,
)
from scoreyard.operators.ordering import get_top_n_per_group
from scoreyard.operators.shaping import union_all

# The percentile rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2000
_SALTS_PER_LOCATION = 4


def profile_clusters(
    points: DataFrame, models: Sequence[ClusterModel], layout: Layout
) -> DataFrame:
    """Return one summary row per cluster of each model, including empty clusters.

    Output columns are `model_no`, `model_name`, `cluster_no`, `centre_<feature>`, `n_points`,
    `mean_<feature>` and `cost` (the sum of squared distances to the centre).
    """
    cluster_stats = (
        score_models_long(points, models, layout, ["cluster_no", "squared_distance"])
        .groupBy("model_no", "cluster_no")
        .agg(
            count("*").alias("n_points"),
            *(
                avg(layout.columns[name]).alias(f"mean_{name}")
                for name in layout.features
            ),
            F.sum("squared_distance").alias("cost"),
        )
    )
    centres = union_all(
        model.centre_table(points.sparkSession).withColumn("model_no", lit(model_no))
        for model_no, model in enumerate(models)
    )
    # Safe to broadcast: the statistics have at most one row per centre.
    return (
        centres.join(broadcast(cluster_stats), ["model_no", "cluster_no"], "left")
        .fillna(0, ["n_points", "cost"])
        .select(model_name_column(models), "*")
    )


def compute_mean_silhouette(
    points: DataFrame, models: Sequence[ClusterModel], layout: Layout
) -> DataFrame:
    """Compute the exact mean `silhouette` and non-empty cluster count per `model_name`.

    Uses squared Euclidean distance. A point's mean squared distance to a cluster's points equals
    its squared distance to their mean plus their variance, so two scans suffice and no pairwise
    distances are computed.
    """
    feature_cols = layout.feature_columns
    cluster_stats = (
        score_models_long(points, models, layout, ["cluster_no"])
        .groupBy("model_no", "cluster_no")
        .agg(
            count("*").alias("size"),
            array(*map(avg, feature_cols)).alias("mean"),
            sum(map(var_pop, feature_cols)).alias("variance"),
        )
        .collect()
    )
    silhouettes, summaries = {}, []
    for model_no, model in enumerate(models):
        stats_by_cluster = {
            row.cluster_no: row for row in cluster_stats if row.model_no == model_no
        }
        silhouette_col = f"silhouette_{model_no}"
        silhouettes[silhouette_col] = _silhouette(
            feature_cols, col(f"cluster_no_{model_no}"), stats_by_cluster
        )
        summaries.append(
            {
                "model_name": lit(model.model_name),
                "n_clusters": lit(len(stats_by_cluster)),
                "silhouette": avg(silhouette_col),
            }
        )
    assignments = score_models_wide(points, models, layout, ["cluster_no"])
    return assignments.withColumns(silhouettes).agg(explode_records(summaries))


def compute_cluster_migration(
    points: DataFrame, old_model: ClusterModel, new_model: ClusterModel, layout: Layout
) -> DataFrame:
    """Count the points that move from each `old_cluster` to each `new_cluster`.

    Returns `n_points`, their `share` of the old cluster, and `is_successor`, which marks the new
    cluster that receives the largest share.
    """
    old_cluster_window = Window.partitionBy("old_cluster")
    rank_window = old_cluster_window.orderBy(desc("n_points"), "new_cluster")
    return (
        score_models_wide(points, [old_model, new_model], layout, ["cluster_no"])
        .withColumnsRenamed(
            {"cluster_no_0": "old_cluster", "cluster_no_1": "new_cluster"}
        )
        .groupBy("old_cluster", "new_cluster")
        .agg(count("*").alias("n_points"))
        .withColumn(
            "share", col("n_points") / F.sum("n_points").over(old_cluster_window)
        )
        .withColumn("is_successor", row_number().over(rank_window) == 1)
    )


def compute_radius_percentiles(
    points: DataFrame, model: ClusterModel, layout: Layout, percentiles: Sequence[int]
) -> DataFrame:
    """Compute `n_points` and the approximate `radius` per `cluster_no` and percentile `pct`."""
    quantiles = constant_array(percentile / 100 for percentile in percentiles)
    radii = percentile_approx(sqrt("squared_distance"), quantiles, _PERCENTILE_ACCURACY)
    return (
        model.score(points, layout)
        .groupBy("cluster_no")
        .agg(count("*").alias("n_points"), radii.alias("radii"))
        .select("*", posexplode("radii").alias("position", "radius"))
        .select(
            "cluster_no",
            item_at(percentiles, "position").alias("pct"),
            "n_points",
            "radius",
        )
    )


def find_farthest_locations(
    points: DataFrame, model: ClusterModel, layout: Layout, n: int
) -> DataFrame:
    """Return each cluster's `n` distinct locations farthest from its centre.

    Ties are broken by coordinates. Output columns are `cluster_no`, `rank_no`, the feature
    columns, `distance` and `n_points`.

    Grouping by every distinct location would shuffle most of the table. Instead, a first scan
    hashes each cluster's locations into a few buckets and finds the maximum distance per bucket.
    The n-th largest maximum is met or exceeded by at least n distinct locations, so it is a lower
    bound for the result, and the second scan filters out anything closer.
    """
    feature_cols = layout.feature_columns
    assignments = model.score(points, layout).withColumn(
        "distance", sqrt("squared_distance")
    )
    bucket = pmod(xxhash64(*feature_cols), _SALTS_PER_LOCATION * n)
    bucket_maxima = [[0.0] * n for _ in model.centres]
    for cluster_no, _, max_distance in (
        assignments.groupBy("cluster_no", bucket).max("distance").collect()
    ):
        bucket_maxima[cluster_no].append(max_distance)
    lower_bounds = constant_array(sorted(distances)[-n] for distances in bucket_maxima)
    candidates = (
        assignments.filter(col("distance") >= lower_bounds[col("cluster_no")])
        .groupBy("cluster_no", *feature_cols, "distance")
        .agg(count("*").alias("n_points"))
    )
    ranked = get_top_n_per_group(
        candidates, "cluster_no", [desc("distance"), *feature_cols], n, "rank_no"
    )
    return ranked.select("cluster_no", "rank_no", *feature_cols, "distance", "n_points")


def _silhouette(
    feature_cols: Sequence[str],
    assigned_cluster: Column,
    stats_by_cluster: Mapping[int, Row],
) -> Column:
    """Compute a point's silhouette from the size, mean and variance of each non-empty cluster."""
    if len(stats_by_cluster) < 2:
        return lit(None).cast("double")

    def lookup_by_cluster(values: Iterable[float]) -> Column:
        values_by_cluster = dict(zip(stats_by_cluster, values, strict=True))
        return constant_array(
            values_by_cluster.get(i, 0.0) for i in range(max(stats_by_cluster) + 1)
        )[assigned_cluster]

    own_cluster_distance = lookup_by_cluster(
        stats.variance for stats in stats_by_cluster.values()
    ) + sum(
        (
            col(name)
            - lookup_by_cluster(
                stats.mean[feature_index] for stats in stats_by_cluster.values()
            )
        )
        ** 2
        for feature_index, name in enumerate(feature_cols)
    )
    # Exclude the point itself from the mean. A singleton cluster divides by zero and scores 0.
    intra_distance = try_divide(
        own_cluster_distance,
        lookup_by_cluster(1 - 1 / stats.size for stats in stats_by_cluster.values()),
    )
    other_cluster_distances = (
        when(
            assigned_cluster != cluster_no,
            squared_distance(feature_cols, stats.mean) + stats.variance,
        )
        for cluster_no, stats in stats_by_cluster.items()
    )
    nearest_distance = least(*other_cluster_distances)
    return zeroifnull(
        try_divide(
            nearest_distance - intra_distance,
            greatest(intra_distance, nearest_distance),
        )
    )
