"""Near-duplicate clustering using an inverted index join on MinHash coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed by every coordinate-value pair of its signature. If two match on
   T of K coordinates, they share one of their K - T + 1 rarest pairs. Those pairs form the prefix.
3. Prefix posting lists are partitioned into cells, co-locating lists with the same members to limit
   text replication. Tasks merge the lists, count collisions and verify edges on full shingle sets.
4. An oversized cell is split into blocks, with one task per block pair. Every block is first paired
   with one hub block, which merges a large duplicate cluster in linear time. Then only documents
   outside the cell's largest component are compared with the rest. Tasks emit one edge per
   document rather than all matching pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scoreyard.llm.arrays import to_list_array
from scoreyard.llm.components import connected_components
from scoreyard.llm.frames import (
    Fields,
    compact_partitions,
    estimate_partition_count,
    look_up,
    text_udf,
    pack_row,
)
from scoreyard.llm.minhash import ShingleSets, SimilarityConfig, merge_posting_lists
from scoreyard.operators.joins import broadcast_if_small
from scoreyard.operators.ordering import get_latest_per_key
from scoreyard.storage.scratch import materialize_parquet

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"
# A document's weight is its shingle count plus this overhead, which also caps documents per block.
_DOCUMENT_WEIGHT = 500
BLOCK_WEIGHT = 500_000


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the lowest id in a connected component of near duplicates, and that document
    is marked `kept`. Words are split on whitespace and ASCII-lowercased. The threshold is inclusive.
    A document with no words or a null id is never matched and is always kept. Rows with the same id
    are treated as one document. Texts are never truncated, and empty input gives empty output.
    Other columns are dropped, so their names cannot collide with the output columns.
    """
    sketch_udf = text_udf(
        lambda: partial(_compute_sketches, similarity), _SKETCH_SCHEMA
    )
    sketches = materialize_parquet(
        docs.select(col("doc_id").cast("long"), inline(array(sketch_udf("text"))))
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialize_parquet(
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("n_shingles", "signature")),
        )
    )
    members = compact_partitions(
        _partition_into_cells(
            _compute_prefixes(representatives, similarity), block_weight
        )
    )
    components = _link_cells(_join_texts(members, docs), similarity, block_weight)

    digest_lookup = representatives.join(components, "doc_id", "left").select(
        "digest", "copies", coalesce("component_id", "doc_id").alias("component_id")
    )
    doc_digests = sketches.drop("signature")
    return (
        look_up(
            doc_digests.filter(is_eligible),
            compact_partitions(digest_lookup),
            "digest",
            uses="copies",
        )
        .select("doc_id", "n_shingles", "component_id")
        .union(
            doc_digests.filter(~is_eligible).select("doc_id", "n_shingles", "doc_id")
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates and deduplicate by `doc_id`, preserving all columns."""
    duplicate_ids = compact_partitions(
        near_duplicate_components(docs, similarity)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .filter(~col("kept") | (col("n_rows") > 1))
    )
    packed_rows = docs.select("doc_id", pack_row())
    deduplicated = packed_rows.join(
        broadcast_if_small(duplicate_ids, 32), "doc_id", "anti"
    )
    if not duplicate_ids.filter("kept").isEmpty():
        repeated_id_rows = packed_rows.join(
            duplicate_ids.filter("kept"), "doc_id", "semi"
        )
        deduplicated = deduplicated.union(
            get_latest_per_key(repeated_id_rows, ["doc_id"], ["row.text"])
        )
    return deduplicated.select("row.*")


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> Fields:
    sets = ShingleSets.of(texts, similarity.shingle_words)
    signatures = sets.signatures(similarity.n_coordinates)
    return {
        "n_shingles": sets.sizes,
        "digest": [
            xxhash.xxh3_128_digest(sets.values[start:end])
            for start, end in pairwise(sets.bounds)
        ],
        "signature": to_list_array(
            signatures.ravel(), np.arange(len(texts) + 1) * signatures.shape[1]
        ),
    }


def _compute_prefixes(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the `prefix` of each document with enough shared keys to reach the threshold.

    Keys unique to one document are the rarest. They take up prefix slots but need no posting list.
    """
    postings = representatives.select(
        "doc_id", "n_shingles", explode("signature").alias("key")
    )
    shared_keys = compact_partitions(
        postings.groupBy("key")
        .agg(count("*").alias("n_posted"))
        .filter(col("n_posted") > 1)
    )
    keys_by_frequency = sort_array(collect_list(struct("n_posted", "key")))["key"]
    n_shared = array_size("keys")
    return compact_partitions(
        look_up(postings, shared_keys, "key", uses="n_posted")
        .groupBy("doc_id", "n_shingles")
        .agg(keys_by_frequency.alias("keys"))
        .filter(n_shared >= similarity.min_matches)
        .select(
            "doc_id",
            (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
            n_shared.alias("n_shared"),
            F.slice("keys", 1, n_shared - similarity.min_matches + 1).alias("prefix"),
        )
    )


def _partition_into_cells(prefixes: DataFrame, block_weight: int) -> DataFrame:
    """Assign posting lists to cells; return one row per document and `cell`, with its keys there.

    Each list is hashed by its member with the most shared keys, which mostly co-locates a cluster.
    """
    n_cells = estimate_partition_count(prefixes, col("weight"), block_weight // 2)
    postings = prefixes.select(
        "doc_id", "weight", "n_shared", explode("prefix").alias("key")
    )
    partition_key = F.max(
        shiftleft(col("n_shared").cast("long"), 32) + F.hash("doc_id")
    )
    cell_lookup = postings.groupBy("key").agg(
        pmod(xxhash64(partition_key), lit(n_cells)).alias("cell"),
        count("*").alias("n_posted"),
    )
    return (
        look_up(
            postings, cell_lookup.filter(col("n_posted") > 1), "key", uses="n_posted"
        )
        .groupBy("cell", "doc_id", "weight")
        .agg(collect_list("key").alias("prefix"))
    )


def _join_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    member_ids = broadcast_if_small(members.select("doc_id"), 16)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return materialize_parquet(
        members.join(texts.join(member_ids, "doc_id", "semi"), "doc_id")
    )


def _link_cells(
    members: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Compute connected components across all cells, returning `doc_id` and `component_id`."""
    n_blocks = ceil(F.sum("weight") / block_weight).alias("n_blocks")
    cells = compact_partitions(
        members.groupBy("cell").agg(n_blocks, count("*").alias("n_members"))
    )
    with_cell_sizes = look_up(members, cells, "cell", uses="n_members")
    hub_pass_members = with_cell_sizes.withColumns(
        {
            "component_id": col("doc_id"),
            "block": _hash_to_block("n_blocks"),
            "n_open": lit(1),
        }
    )
    components = connected_components(_link_blocks(hub_pass_members, similarity))
    needs_second_pass = col("n_blocks") > 2
    if cells.filter(needs_second_pass).isEmpty():
        return components
    second_pass_members = materialize_parquet(
        with_cell_sizes.filter(needs_second_pass)
        .join(components, "doc_id", "left")
        .select(
            *members.columns, coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    new_edges = _link_blocks(
        _isolate_largest_component(second_pass_members, block_weight), similarity
    )
    return connected_components(components.union(new_edges))


def _isolate_largest_component(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each cell's largest component to its last blocks, which need no mutual comparison."""
    components = members.groupBy("cell", "component_id").agg(
        F.sum("weight").alias("weight"), count("*").alias("n_members")
    )
    cells = components.groupBy("cell").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_open"),
        ceil(F.max("weight") / block_weight).alias("n_settled"),
        F.sum("n_members").alias("n_members"),
    )
    is_unresolved = col("component_id") != col("largest")
    n_open = col("n_open")
    block = when(is_unresolved, _hash_to_block("n_open")).otherwise(
        n_open + _hash_to_block("n_settled")
    )
    unresolved_cells = compact_partitions(cells.filter(n_open > 0))
    return look_up(members, unresolved_cells, "cell", uses="n_members").withColumns(
        {"block": block, "n_blocks": n_open + col("n_settled")}
    )


def _hash_to_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "cell"), col(n_blocks_col))


def _link_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find edges by comparing each of a cell's first `n_open` blocks with every other block."""

    def find_edges(block_pair: pa.Table) -> pa.Table:
        old_ids = block_pair["component_id"].to_numpy()
        texts, prefixes = (
            block_pair[name].combine_chunks() for name in ("text", "prefix")
        )
        new_ids = merge_posting_lists(texts, prefixes, old_ids, similarity)
        return pa.table({"doc_id": old_ids, "component_id": new_ids}).filter(
            old_ids != new_ids
        )

    block = col("block")
    n_blocks = col("n_blocks")
    n_open = col("n_open")
    candidate_blocks = sequence(
        lit(0), when(block < n_open, n_blocks).otherwise(n_open) - 1
    )
    partner_blocks = when(n_blocks == 1, candidate_blocks).otherwise(
        array_remove(candidate_blocks, block)
    )
    return (
        members.withColumn("partner", explode(partner_blocks))
        .select(
            least(block, "partner").alias("first_block"),
            greatest(block, "partner").alias("second_block"),
            *("cell", "component_id", "prefix", "text"),
        )
        .groupBy("cell", "first_block", "second_block")
        .applyInArrow(find_edges, "doc_id long, component_id long")
    )
