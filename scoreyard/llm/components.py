"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from scoreyard.llm.frames import compact_partitions, look_up


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute connected components from ID pairs, returning `doc_id` and `component_id`.

    Each component is identified by its minimum ID, which gets no row of its own. Edges may be
    duplicated and in either direction. Self-loops and edges with a null endpoint are ignored.
    The iteration count grows logarithmically with the longest path, and the edge count never grows.
    """
    pairs = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    ordered = (
        greatest("one", "other").alias("high"),
        least("one", "other").alias("low"),
    )
    edges = compact_partitions(pairs.select(*ordered).distinct())
    while True:
        nodes = compact_partitions(_compute_node_stats(edges))
        if nodes.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty():
            return edges.toDF("doc_id", "component_id")
        edges = compact_partitions(
            _small_star(compact_partitions(_large_star(edges, nodes)))
        )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each `node`, its `degree`, and the `lowest` ID among itself and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = look_up(
        edges, nodes.withColumnRenamed("node", "low"), "low", uses="degree"
    )
    return joined.select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_ids = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        look_up(edges, min_ids, "high", uses="degree")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )
