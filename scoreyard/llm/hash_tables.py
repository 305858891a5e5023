"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

A table has one Arrow file per shard. Hashes are sorted and bucketed by their leading bits, and a
directory holds the bucket offsets, so those bits are not stored and a lookup reads only one or two
cache lines. Few count rows are distinct, so they are dictionary-encoded as one row index per hash.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import PurePosixPath
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from scoreyard.llm.arrays import counts_to_bounds, hash_rows, narrowed, run_bounds

# A bucket holds between 2 ** (n - 1) and 2 ** n hashes on average.
_BUCKET_BITS = 5


def get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each unsigned hash's shard id, matching Spark's `pmod` of the same bits as a long."""
    return hashes.view(np.int64) % n_shards


@dataclass(frozen=True)
class HashTable:
    """Handle to a sharded table: its folder URI, including the scheme, and its shard count."""

    folder: str
    n_shards: int

    def write_shard(
        self,
        shard_id: int,
        hashes: np.ndarray,
        counts: Sequence[np.ndarray],
        dtype: type = np.uint32,
    ) -> None:
        """Write a shard's sorted, distinct hashes and their count columns.

        With 32 bits stored per hash, the false positive rate is below 1 in 10 ** 8. The write is
        atomic, so task retries are safe.
        """
        batch = _to_record_batch(hashes, counts, np.dtype(dtype))
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        uri = quote(self.folder.replace("s3a://", "s3://", 1), safe=":/@")
        file_system, folder = fs.FileSystem.from_uri(uri)
        file_system.create_dir(folder)
        temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)
        file_system.move(temp_path, f"{folder}/{shard_id}.arrow")

    def share_with_workers(self, spark: SparkSession) -> None:
        """Distribute a remote table to each executor, as only local files can be memory-mapped."""
        if urlparse(self.folder).scheme != "file":
            spark.sparkContext.addFile(self.folder, recursive=True)

    def mapped_shard(self, shard_id: int) -> MappedShard:
        """Memory-map a shard from a mounted folder, or from the executor's copy of a remote one."""
        location = urlparse(self.folder)
        path = PurePosixPath(location.path)
        folder = path if location.scheme == "file" else SparkFiles.get(path.name)
        return MappedShard(f"{folder}/{shard_id}.arrow")


class MappedShard:
    """A memory-mapped shard. All workers on a machine share its pages."""

    def __init__(self, local_path: str) -> None:
        with pa.memory_map(local_path) as source:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0)
            ]
        self._directory, self._remainders, self._row_numbers, *self.counts = arrays

    def column(self, index: int) -> np.ndarray:
        """Return a decoded count column, with one value per hash."""
        return self.counts[index][self._row_numbers]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search for the hashes; return a presence mask and each match's count row index."""
        if not len(self._remainders):
            return np.zeros(len(hashes), bool), self._row_numbers
        n_bits = len(self._directory).bit_length() - 1
        buckets, targets = _split_hash_bits(hashes, n_bits, self._remainders.dtype)
        pos = self._directory[buckets].astype(np.int64)
        end = self._directory[buckets + 1]
        remaining = end - pos
        for _ in range(int(remaining.max(initial=0)).bit_length()):
            half = remaining >> 1
            pos += half * (self._remainders.take(pos + half, mode="clip") <= targets)
            remaining -= half
        is_present = (pos < end) & (self._remainders.take(pos, mode="clip") == targets)
        return is_present, self._row_numbers[pos[is_present]]


class MappedTable:
    """Memory-mapped view of all shards of a table that has been distributed to the workers."""

    def __init__(self, table: HashTable) -> None:
        self._shards = [
            table.mapped_shard(shard_id) for shard_id in range(table.n_shards)
        ]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return counts with shape (count columns, hashes), using zeros for missing hashes."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        shard_ids = narrowed(get_shard_ids(unique_hashes, len(self._shards)))
        shard_order = np.argsort(shard_ids, kind="stable")
        counts = np.zeros((len(self._shards[0].counts), len(unique_hashes)), np.int64)
        for start, end in pairwise(run_bounds(shard_ids[shard_order])):
            indices = shard_order[start:end]
            shard = self._shards[shard_ids[indices[0]]]
            is_present, rows = shard.find(unique_hashes[indices])
            counts[:, indices[is_present]] = [column[rows] for column in shard.counts]
        return counts.take(inverse, axis=1)


def _to_record_batch(
    hashes: np.ndarray, counts: Sequence[np.ndarray], dtype: np.dtype
) -> pa.RecordBatch:
    """Encode a shard as a single-row record batch with one list column per array."""
    n_bits = max(1, len(hashes).bit_length() - _BUCKET_BITS)
    buckets, remainders = _split_hash_bits(hashes, n_bits, dtype)
    encoded = pa.array(hash_rows(counts)).dictionary_encode()
    row_numbers = encoded.indices.to_numpy()
    source_indices = np.zeros(len(encoded.dictionary), np.int64)
    source_indices[row_numbers] = np.arange(len(hashes))
    arrays = {
        "directory": narrowed(
            counts_to_bounds(np.bincount(buckets, minlength=1 << n_bits))
        ),
        "remainders": remainders,
        "row_numbers": narrowed(row_numbers),
        **{
            f"count_{i}": narrowed(column[source_indices])
            for i, column in enumerate(counts)
        },
    }
    return pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )


def _split_hash_bits(
    hashes: np.ndarray, n_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split hashes into buckets (leading `n_bits`) and remainders (next bits that fit `dtype`)."""
    remainders = (hashes << n_bits) >> (64 - 8 * dtype.itemsize)
    return (hashes >> (64 - n_bits)).view(np.int64), remainders.astype(dtype)
