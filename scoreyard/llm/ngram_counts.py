"""Task-local n-gram counts and the compressed block format used to shuffle them.

Nearly every long n-gram is distinct, so map-side aggregation does little to reduce shuffle size.
Each n-gram would take about 15 bytes on disk as a Spark row, compared with 3 or 4 in a block.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from scoreyard.llm.arrays import hash_rows, narrowed, run_bounds
from scoreyard.llm.hash_tables import get_shard_ids

BLOCKS_SCHEMA = "shard int, columns array<array<binary>>"
_COLUMNS_TYPE = pa.list_(pa.list_(pa.binary()))

# The compressed byte planes of each column.
Block = list[list[bytes]]


@dataclass(frozen=True)
class NgramCounts:
    """Columnar n-gram counts: one array of word ids per n-gram position and one array per count."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each n-gram."""
        return hash_rows(self.words)

    def merged(self) -> NgramCounts:
        """Sum the counts for each distinct n-gram and return the result sorted by hash."""
        hashes = self.hashes()
        order = np.argsort(hashes)
        run_starts = run_bounds(hashes[order])[:-1]
        unique_idx = order[run_starts]
        sums = (
            np.add.reduceat(column[order], run_starts, dtype=np.uint64)
            for column in self.counts
        )
        return NgramCounts(
            [column[unique_idx] for column in self.words], list(map(narrowed, sums))
        )

    def to_blocks(self, n_shards: int) -> pa.RecordBatch:
        """Serialise the n-grams into one `BLOCKS_SCHEMA` row per non-empty shard.

        Each block is sorted by first word id, so that column delta-encodes to small values.
        """
        shards = get_shard_ids(self.hashes(), n_shards)
        order = np.argsort(shards << 40 | self.words[0].astype(np.int64))
        bounds = run_bounds(shards[order])
        first_words, *other_columns = (
            column[order] for column in (*self.words, *self.counts)
        )
        deltas = np.diff(first_words, prepend=first_words[:1])
        deltas[bounds[:-1]] = first_words[bounds[:-1]]

        compress = zstandard.ZstdCompressor(level=1).compress
        planes = [_to_byte_planes(column) for column in (deltas, *other_columns)]
        blocks = [
            [[compress(plane[start:end]) for plane in column] for column in planes]
            for start, end in pairwise(bounds)
        ]
        block_shards = shards[order[bounds[:-1]]].astype(np.int32)
        return pa.record_batch(
            {"shard": block_shards, "columns": pa.array(blocks, _COLUMNS_TYPE)}
        )

    @classmethod
    def from_blocks(
        cls, blocks: list[Block], n_words: int, n_counts: int
    ) -> NgramCounts:
        """Deserialise and concatenate blocks without merging duplicate n-grams."""
        parts = [[np.zeros(0, np.uint8)] for _ in range(n_words + n_counts)]
        decompress = zstandard.ZstdDecompressor().decompress
        for block in blocks:
            for col_idx, planes in enumerate(block):
                values = _from_byte_planes(list(map(decompress, planes)))
                parts[col_idx].append(
                    narrowed(values.cumsum()) if col_idx == 0 else values
                )
        columns = list(map(np.concatenate, parts))
        return cls(columns[:n_words], columns[n_words:])


def _to_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split values into byte planes, least significant first. Planes compress better separately."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    return [(values >> shift).astype(np.uint8) for shift in range(0, n_bits, 8)]


def _from_byte_planes(planes: list[bytes]) -> np.ndarray:
    dtype = np.min_scalar_type(256 ** len(planes) - 1)
    widened = (np.frombuffer(plane, np.uint8).astype(dtype) for plane in planes)
    return sum(plane << 8 * byte_idx for byte_idx, plane in enumerate(widened))
