"""Pack tokenised documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A chunk is in size class k if k chunks of its length fit in a sequence and k + 1 don't. A sequence
holds exactly k chunks of class k, so filling it needs no search or coordination between workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from scoreyard.llm.arrays import to_string_array, counts_to_bounds, owners, run_bounds
from scoreyard.llm.frames import (
    MEGABYTE,
    estimate_partition_count,
    unpack_row,
    slice_by_bytes,
    pack_row,
)
from scoreyard.llm.tokens import ByteLevelTokenizer

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold `capacity` tokens, and each document ends with `end_id`.

    A document is split until its padding overhead is at most `max_padding` times its length; at 1,
    only documents longer than a sequence are split. A worker packs `group_bytes` of text at a time.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.01
    group_bytes: int = 8 * MEGABYTE

    def piece_lengths(self, n_tokens: int) -> list[int]:
        """Return chunk lengths, splitting off full slots until the remainder meets `max_padding`."""
        n_full, remaining = divmod(n_tokens, self.capacity)
        lengths = [self.capacity] * n_full
        while remaining:
            size_class = self.capacity // remaining
            within_limit = (
                self.capacity // size_class - remaining <= self.max_padding * n_tokens
            )
            lengths.append(
                remaining if within_limit else self.capacity // (size_class + 1)
            )
            remaining -= lengths[-1]
        return lengths


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per chunk with the `chunk_documents` and `assign_chunks_to_sequences` columns.

    Null or empty text yields only the end token, and long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with null ids. Empty input gives empty output.
    Chunks within a size class are assigned in `doc_id` order. Other columns are dropped.
    """
    chunks = chunk_documents(docs, tokenizer_path, config)
    return assign_chunks_to_sequences(chunks, count_groups(docs, config), config)


def count_groups(docs: DataFrame, config: PackingConfig = PackingConfig()) -> int:
    """Return the number of packing groups, based on the size of the documents."""
    return estimate_partition_count(
        docs, zeroifnull(octet_length("text")) + 64, config.group_bytes
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and chunk documents into rows of `doc_id`, `start`, `length`, `doc_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers. `start` is the chunk's token offset in its document.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(tokenizer_path)
        for batch in batches:
            for part in slice_by_bytes(batch["text"], 2 * MEGABYTE):
                yield _chunk_batch(batch[part], tokenizer, config)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(chunk_partition, _CHUNKS_SCHEMA)


def assign_chunks_to_sequences(
    chunks: DataFrame, n_groups: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add each chunk's `size_class`, `sequence_id` and `offset` within that sequence.

    Grouping and ordering are derived deterministically from `doc_id`, `start` and `length`, so a
    retried task builds the same sequences. Sequence ids are unique but not consecutive.
    """

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        sort_keys = ("size_class", "doc_id", "start", "length")
        group = group.sort_by([(name, "ascending") for name in sort_keys])
        sequence_ids, offsets = bin_pack_chunks(
            group["length"].to_numpy(), config.capacity
        )
        assignments = {
            "sequence_id": (key[0].as_py() << 32) + sequence_ids,
            "offset": offsets,
        }
        return pa.table(
            {"row": group["row"], "size_class": group["size_class"], **assignments}
        )

    keyed = chunks.select(
        pack_row(),
        floor(config.capacity / col("length")).alias("size_class"),
        pmod(xxhash64("doc_id", "start", "length"), lit(n_groups)).alias("group"),
        *("doc_id", "start", "length"),
    )
    schema = (
        StructType(keyed.schema.fields[:2])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    assigned_chunks = keyed.groupBy("group").applyInArrow(pack_group, schema)
    return unpack_row(assigned_chunks, "sequence_id", "offset", "size_class")


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `sequence_id`, unpadded `ids` and chunk `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    offsets = sorted_chunks["offset"].alias("offsets")
    return assigned_chunks.groupBy("sequence_id").agg(token_ids.alias("ids"), offsets)


def bin_pack_chunks(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each chunk. `lengths` must be sorted by size class.

    Each class k has fewer than k leftover chunks. These are packed together with first-fit
    decreasing, so that every class doesn't end with its own partially filled sequence.
    """
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_closed, leftovers = 0, []
    for start, end in pairwise(run_bounds(capacity // lengths)):
        per_sequence = capacity // lengths[start]
        n_sequences = (end - start) // per_sequence
        packed_slice = slice(start, start + n_sequences * per_sequence)
        length_matrix = lengths[packed_slice].reshape(n_sequences, per_sequence)
        sequence_ids[packed_slice] = (
            n_closed + np.arange(length_matrix.size) // per_sequence
        )
        offsets[packed_slice] = (length_matrix.cumsum(axis=1) - length_matrix).ravel()
        n_closed += n_sequences
        leftovers += range(packed_slice.stop, end)
    used_tokens = np.zeros(len(leftovers), np.int64)
    for chunk_idx in sorted(leftovers, key=lambda idx: -lengths[idx]):
        first_fit = np.argmax(used_tokens + lengths[chunk_idx] <= capacity)
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            n_closed + first_fit,
            used_tokens[first_fit],
        )
        used_tokens[first_fit] += lengths[chunk_idx]
    return sequence_ids, offsets


def _chunk_batch(
    docs: pa.RecordBatch, tokenizer: ByteLevelTokenizer, config: PackingConfig
) -> pa.RecordBatch:
    tokens = tokenizer.encode(docs["text"])
    ids = np.insert(tokens.ids, tokens.bounds[1:], config.end_id).astype(
        "<u4", copy=False
    )
    doc_tokens = np.diff(tokens.bounds) + 1
    splits = [config.piece_lengths(n_tokens) for n_tokens in doc_tokens.tolist()]
    lengths = np.concatenate(splits)
    doc_idx = owners(counts_to_bounds(list(map(len, splits))))
    bounds = counts_to_bounds(lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": bounds[:-1] - counts_to_bounds(doc_tokens)[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_string_array(ids, bounds * ids.itemsize).view(pa.binary()),
        }
    )
