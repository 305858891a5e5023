"""Partition documents into evenly sized shards while co-locating linked documents.

Uses balanced label propagation (Ugander and Backstrom, 2013). Linked documents start evenly
distributed, then iteratively move to the shard with most of their neighbours, subject to its byte
quota. Unlinked documents are assigned last to balance the shard sizes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scoreyard.functions.formulas import constant_array
from scoreyard.llm.frames import (
    compact_partitions,
    count_below,
    look_up,
    unpack_row,
    sum_column,
    pack_row,
)
from scoreyard.operators.ordering import with_running_totals
from scoreyard.operators.shaping import create_small_df

# Sizes within this factor are treated as equal, giving at most 4,400 classes for 64-bit sizes.
_SIZE_CLASS_STEP = 1.01
_QUOTA_ATTEMPTS = 8


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    n_shards: int,
    tolerance: float = 0.03,
    max_steps: int = 6,
) -> DataFrame:
    """Add `shard` and `slot` (zero-based position in the shard) to rows with `doc_id` and `size`.

    `links` has two id columns. Self-links and links to null or unknown ids are ignored, and
    duplicate links count once. A move never fills a shard beyond the mean size, or beyond
    `tolerance` above it when nearly all documents are linked; larger groups are split. A null size
    counts as 0. Duplicate rows each get a slot, and ties are broken by id hash. Rows with a null id
    are treated as unlinked, and empty input yields empty output.

    Existing `shard` and `slot` columns are replaced; other columns pass through. The rows are
    materialised several times, so omit the text here and let `write_shards` join it back.
    """
    size = zeroifnull("size").cast("long").alias("size")
    packed = compact_partitions(df.select(pack_row(), "doc_id", size))
    edges = compact_partitions(_symmetrize_edges(links))
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    sizes = packed.groupBy("doc_id").agg(F.sum("size").alias("size"))
    nodes = compact_partitions(sizes.join(degrees, "doc_id"))
    capacity = (
        max(sum_column(packed, "size"), (1 + tolerance) * sum_column(nodes, "size"))
        / n_shards
    )

    assignments, loads = _propagate_labels(
        nodes, edges, np.full(n_shards, capacity), max_steps
    )
    linked = packed.join(assignments.select("doc_id", "shard"), "doc_id")
    unlinked = _assign_greedily(
        compact_partitions(packed.join(assignments, "doc_id", "anti")), loads
    )
    combined = linked.unionByName(unlinked).withColumn("rows", lit(1))
    numbered = with_running_totals(
        compact_partitions(combined), ["shard"], ["doc_id", "size"], ["rows"]
    )
    return unpack_row(numbered, "shard", (col("rows_so_far") - 1).alias("slot"))


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents with unique ids to a new directory, partitioned by shard and sorted by slot.

    A large shard is written by several tasks; reading its files in name order preserves slot order.
    """
    sharded_docs = docs.drop("shard", "slot").join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    sharded_docs.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def build_group_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the lowest id in its group, which is enough to connect the group."""
    members = df.select("doc_id", col(group_col).alias("group"))
    hubs = members.groupBy("group").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n_rows")
    )
    shared_hubs = compact_partitions(hubs.filter(col("n_rows") > 1))
    return look_up(members, shared_hubs, "group", uses="n_rows").select("doc_id", "hub")


def allocate_balanced_counts(loads: np.ndarray, count: int, size: float) -> np.ndarray:
    """Return per-shard counts from assigning equal-sized items in turn to the least-loaded shard."""
    sorted_loads = np.sort(loads)
    target_load = np.min(
        (count * size + sorted_loads.cumsum()) / np.arange(1, len(loads) + 1)
    )
    counts = np.floor(np.maximum(target_load - loads, 0) / size * (1 - 1e-12)).astype(
        np.int64
    )
    counts[
        np.argsort(loads + counts * size, kind="stable")[: count - counts.sum()]
    ] += 1
    return counts


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    edges = links.toDF("doc_id", "other").filter(col("doc_id") != col("other"))
    return edges.union(edges.select("other", "doc_id")).distinct()


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, capacities: np.ndarray, max_steps: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign a `shard` to each linked document and return the assignments and shard loads.

    Steps alternate between moves to shards that hold a lower-id neighbour and moves to shards that
    don't, so two neighbours never swap shards.
    """
    assignments = compact_partitions(_assign_greedily(nodes, np.zeros(len(capacities))))
    (loads,) = _sum_bytes_by_shard(assignments, ["shard"], len(capacities))
    for step in range(max_steps):
        free_bytes = np.maximum(capacities - loads, 0)
        proposals = compact_partitions(
            _propose_moves(assignments, edges, free_bytes, step)
        )
        move_to_lower = proposals.agg(
            F.min("has_lower") if step % 2 else F.max("has_lower")
        ).first()[0]
        if move_to_lower is None:
            break
        moves = _filter_moves_by_quota(
            proposals.filter(col("has_lower") == move_to_lower), free_bytes
        )
        with_targets = assignments.join(
            moves.select("doc_id", "target"), "doc_id", "left"
        )
        assignments = compact_partitions(
            with_targets.withColumn("shard", coalesce("target", "shard")).drop("target")
        )
        (loads,) = _sum_bytes_by_shard(assignments, ["shard"], len(capacities))
    return assignments, loads


def _sum_bytes_by_shard(
    df: DataFrame, shard_columns: list[str], n_shards: int
) -> np.ndarray:
    """Sum `size` by shard, returning one row of totals for each of `shard_columns`."""
    exploded = df.select(posexplode(array(*shard_columns)), "size")
    sums = np.zeros((len(shard_columns), n_shards))
    for column_index, shard, size in (
        exploded.groupBy("pos", "col").sum("size").collect()
    ):
        sums[column_index, shard] = size
    return sums


def _assign_greedily(df: DataFrame, loads: np.ndarray) -> DataFrame:
    """Add `shard` by assigning rows, largest first, to the least-loaded shard.

    The allocation is planned from a histogram of the sizes. Each row's rank within its size class
    then determines its shard in that plan.
    """
    clamped_size = greatest("size", lit(1))
    binned = df.withColumns(
        {
            "size_class": floor(log(_SIZE_CLASS_STEP, clamped_size)),
            "draw": xxhash64("doc_id", "size"),
            "rows": lit(1),
        }
    )
    histogram = (
        binned.groupBy("size_class").agg(F.count("*"), F.sum(clamped_size)).collect()
    )
    plan = []
    for size_class, count, size in sorted(histogram, reverse=True):
        counts = allocate_balanced_counts(loads, count, size / count)
        loads = loads + counts * (size / count)
        plan.append((size_class, counts.cumsum().tolist()))
    last_ranks = create_small_df(
        df.sparkSession, plan, "size_class long, last_ranks array<long>"
    )
    shard = count_below(col("last_ranks"), col("rows_so_far")).alias("shard")
    return (
        with_running_totals(binned, ["size_class"], ["draw"], ["rows"])
        .join(broadcast(last_ranks), "size_class")
        .select(*df.columns, shard)
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, free_bytes: np.ndarray, step: int
) -> DataFrame:
    """Return the documents that would gain neighbours in a `target` shard, with each move's `cost`.

    The cost is bytes per link gained, multiplied by the neighbours' degree so that a very large
    group doesn't starve small ones. Each document proposes its best target per `has_lower` value.
    """
    neighbours = assignments.select("doc_id", "shard", "degree").toDF(
        "other", "target", "other_degree"
    )
    votes = (
        look_up(edges, neighbours, "other", uses="other_degree")
        .groupBy("doc_id", "target")
        .agg(
            F.count("*").alias("votes"),
            bool_or(col("other") < col("doc_id")).alias("has_lower"),
            F.min("other_degree").alias("other_degree"),
        )
    )
    candidate = struct(
        "votes", xxhash64("target", lit(step)), *votes.drop("votes").columns
    )
    fits = col("size") <= _lookup_by_target_shard(free_bytes)
    has_lower = col("has_lower")
    best = array(
        *(
            F.max(when(fits & direction, candidate))
            for direction in (has_lower, ~has_lower)
        )
    )
    current_votes = zeroifnull(F.max(when(col("target") == col("shard"), col("votes"))))
    gain = col("best.votes") - col("at_home")
    cost = col("size") / gain * col("best.other_degree")
    return (
        votes.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(best.alias("best"), current_votes.alias("at_home"))
        .withColumn("best", explode("best"))
        .filter(gain > 0)
        .select(
            "doc_id",
            "size",
            "shard",
            "best.target",
            "best.has_lower",
            cost.alias("cost"),
        )
    )


def _filter_moves_by_quota(proposals: DataFrame, free_bytes: np.ndarray) -> DataFrame:
    """Accept the proposed moves that fit the shard quotas, lowest cost first.

    A shard's quota is its free capacity plus its outflow. Outflow depends on the other shards'
    quotas, so all quotas are lowered iteratively until the moves fit. The fallback uses only the
    free capacity, which is always safe.
    """
    inflow, outflow = _sum_bytes_by_shard(
        proposals, ["target", "shard"], len(free_bytes)
    )
    if (inflow <= free_bytes + outflow).all():
        return proposals
    ranked = compact_partitions(
        with_running_totals(proposals, ["target"], ["cost", "doc_id"], ["size"])
    )
    for _ in range(_QUOTA_ATTEMPTS):
        # Reserve half the free capacity in case the outflow is smaller than estimated.
        quotas = np.maximum(free_bytes, free_bytes / 2 + outflow)
        moves = ranked.filter(col("size_so_far") <= _lookup_by_target_shard(quotas))
        inflow, outflow = _sum_bytes_by_shard(
            moves, ["target", "shard"], len(free_bytes)
        )
        if (inflow <= free_bytes + outflow).all():
            return moves
    return ranked.filter(col("size_so_far") <= _lookup_by_target_shard(free_bytes))


def _lookup_by_target_shard(shard_values: np.ndarray) -> Column:
    return constant_array(shard_values.tolist())[col("target")]
