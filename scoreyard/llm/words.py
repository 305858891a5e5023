"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scoreyard.llm.arrays import (
    to_string_array,
    counts_to_bounds,
    mix64,
    concat_ranges,
    find_true_runs,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Hashing is vectorised in 8-byte blocks up to this length; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array, ending: str = "") -> tuple[bytes, np.ndarray]:
    """Append `ending` to each text and return the joined bytes and offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), ending, ""
    )
    if isinstance(terminated, pa.ChunkedArray):
        terminated = terminated.combine_chunks()
    offsets = counts_to_bounds(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def isin_bytes(data: bytes, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `values`."""
    return np.frombuffer(
        data.translate(bytes(byte in values for byte in range(256))), bool
    )


@dataclass(frozen=True)
class Words:
    """Word `n` is `data[starts[n]:ends[n]]`; text `t` has the words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
        """Split texts on `separators` (ASCII whitespace by default), without normalisation."""
        data, text_offsets = to_utf8_buffer(texts, ending=" ")
        starts, ends = find_true_runs(~isin_bytes(data, separators))
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def lowered(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls.of(pc.ascii_lower(texts))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lowercase all Unicode letters and split on ASCII whitespace and punctuation."""
        return cls.of(pc.utf8_lower(texts), WHITESPACE + PUNCTUATION)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full `width`-word window within their text."""
        return np.repeat(self.bounds[1:] - width, self.counts) >= np.arange(len(self))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(mix64(prefixes) + lengths.view(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), lengths[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start : start + n]) for start, n in spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64)
        return hashes

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Join the words in each segment of `indices` with single spaces."""
        lengths = self.ends[indices] - self.starts[indices]
        has_space = np.ones(len(indices), bool)
        has_space[offsets[1:][np.diff(offsets) > 0] - 1] = False
        widths = lengths + has_space
        data = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], widths)
        ]
        byte_offsets = counts_to_bounds(widths)
        data[byte_offsets[1:][has_space] - 1] = ord(" ")
        return to_string_array(data, byte_offsets[offsets])

    def phrases(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> pa.StringArray:
        """Join `counts` consecutive words from each start index with single spaces."""
        counts = np.broadcast_to(counts, len(start_indices))
        return self.joined(
            concat_ranges(start_indices, counts), counts_to_bounds(counts)
        )
