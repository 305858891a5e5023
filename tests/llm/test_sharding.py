"""Tests for balanced sharding: even shard sizes, contiguous slots and a small edge cut."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scoreyard.llm.queries import document_shards, read_table
from scoreyard.llm.sharding import (
    assign_shards,
    allocate_balanced_counts,
    build_group_edges,
    write_shards,
)
from scoreyard.operators.shaping import create_small_df

SIZES = "doc_id long, size long"
LINKS = "one long, other long"


def shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return np.array(list(sizes.values()))


def find_groups_spanning_shards(rows, column):
    shard_counts = Counter(
        group for group, _ in {(row[column], row.shard) for row in rows}
    )
    return [group for group, n_shards in shard_counts.items() if n_shards > 1]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=6),
    st.integers(1, 30),
    st.integers(1, 20),
)
def test_balanced_allocation_matches_greedy_assignment(loads, count, size):
    balanced_loads = loads + size * allocate_balanced_counts(
        np.array(loads, float), count, size
    )
    for _ in range(count):
        loads[loads.index(min(loads))] += size
    assert sorted(balanced_loads) == sorted(loads)


def test_colocates_communities_within_shard_quotas(spark):
    rng = random.Random(0)
    edges = [(n, n - n % 20 + rng.randrange(20)) for n in range(2000) for _ in range(4)]
    edges += [(rng.randrange(2000), rng.randrange(2000)) for _ in range(200)]
    sizes_df = create_small_df(
        spark, [(n, rng.randrange(50, 150)) for n in range(2000)], SIZES
    )
    rows = assign_shards(
        sizes_df, create_small_df(spark, edges, LINKS), 4, max_steps=10
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    loads = shard_sizes(rows)
    assert len(shard_by_doc) == 2000 and loads.max() <= 1.03 * loads.mean()
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_splits_only_groups_exceeding_shard_size(spark):
    groups = [-1 if n % 3 == 0 else n // 6 if n < 900 else n for n in range(3000)]
    members = [(n, 100, group) for n, group in enumerate(groups)]
    docs = create_small_df(spark, members, f"{SIZES}, kind long")
    rows = assign_shards(docs, build_group_edges(docs, "kind"), 10).collect()
    assert shard_sizes(rows).tolist() == [30_000] * 10
    assert find_groups_spanning_shards(rows, "kind") == [-1]
    repartitioned_result = assign_shards(
        docs.repartition(7), build_group_edges(docs, "kind"), 10
    )
    assert sorted(repartitioned_result.collect()) == sorted(rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    sizes = [(1, 10), (1, 10), (2, None), (None, 10), (None, 10), (3, 0), (4, 10**12)]
    extra_columns = {"shard": lit("old"), "rows": lit("mine")}
    docs = create_small_df(spark, sizes, SIZES).withColumns(extra_columns)
    edges_df = create_small_df(
        spark, [(1, 2), (2, 1), (3, 3), (3, None), (3, 99)], LINKS
    )
    rows = assign_shards(docs, edges_df, 3).collect()
    assert Counter(row[:3] for row in rows) == Counter((*row, "mine") for row in sizes)
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1
    assert shard_sizes(rows).max() == 10**12
    assert assign_shards(docs.limit(0), edges_df.limit(0), 3).collect() == []


def test_writes_sample_corpus_as_balanced_shards(spark, tables, tmp_path):
    assignments_df = document_shards(spark, tables)
    write_shards(
        read_table(spark, tables, "documents"), assignments_df, f"{tmp_path}/shards"
    )
    rows = assignments_df.collect()
    shard_table = pq.read_table(f"{tmp_path}/shards/shard=7")
    expected_rows = sorted(
        (row for row in rows if row.shard == 7), key=lambda row: row.slot
    )
    checksums = [zlib.crc32(text.encode()) for text in shard_table["text"].to_pylist()]
    assert checksums == [row.text_crc32 for row in expected_rows]
    sizes = shard_sizes(rows)
    assert len(sizes) == 40 and sizes.max() < 1.01 * sizes.min()
    assert len(find_groups_spanning_shards(rows, "text_crc32")) <= 1
