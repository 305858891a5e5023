"""Shingle sets, MinHash signatures, and posting list merging within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from scoreyard.llm.arrays import (
    counts_to_bounds,
    mix64,
    generate_odd_multipliers,
    owners,
    concat_ranges,
    run_bounds,
    segment_sums,
    rolling_hashes,
)
from scoreyard.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings, where `percent` is the minimum Jaccard similarity of shingle sets.

    Signatures have `n_coordinates` values. `miss_probability` bounds the chance that a pair exactly
    at the threshold has too few collisions to be compared; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 64
    miss_probability: float = 1e-6

    @property
    def min_matches(self) -> int:
        """The most matching coordinates that can be required without exceeding `miss_probability`."""
        n, p = self.n_coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(1, sum(prob <= self.miss_probability for prob in binomial_cdf))


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes, stored in `values[bounds[n]:bounds[n + 1]]` for text `n`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle the texts. A text under `width` words has one shingle, or none without words."""
        words = Words.lowered(texts)
        hashes = words.hashes()
        shingles = mix64(rolling_hashes(hashes, width))
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if 0 < end - start < width:
                sets.append(mix64(rolling_hashes(hashes[start:end], end - start)[:1]))
            else:
                sorted_shingles = np.sort(shingles[start : max(start, end - width + 1)])
                sets.append(sorted_shingles[run_bounds(sorted_shingles)[:-1]])
        return cls(
            np.concatenate([hashes[:0], *sets]), counts_to_bounds(list(map(len, sets)))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def signatures(self, n_coordinates: int) -> np.ndarray:
        """Return one MinHash signature per set: its minimum shingle hash under each permutation."""
        signatures = np.zeros((len(self.sizes), n_coordinates), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        for coordinate, multiplier in enumerate(
            generate_odd_multipliers(n_coordinates, seed=0)
        ):
            min_hashes = np.minimum.reduceat(
                self.values * multiplier, self.bounds[non_empty]
            )
            # Mix in the coordinate so that each value can serve as a posting list key.
            signatures[non_empty, coordinate] = mix64(min_hashes ^ multiplier)
        return signatures.view(np.int64)


def merge_posting_lists(
    texts: pa.Array,
    prefixes: pa.ListArray,
    components: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the components of near duplicates that share a prefix key, keeping the lowest id.

    Each document's candidates come from merging the short posting lists, those of its prefix. Long
    lists are skipped, and collisions in them are counted by comparing the two signatures.
    Candidates with enough collisions are verified on their full shingle sets. Documents in the same
    component are never compared, so a near-duplicate cluster costs about one comparison per member.
    """
    sets = ShingleSets.of(texts, similarity.shingle_words)
    signatures = sets.signatures(similarity.n_coordinates)
    min_matches = similarity.min_matches
    verifier = _JaccardVerifier(sets, similarity.percent)
    components = components.copy()

    keys = prefixes.flatten().to_numpy()
    key_bounds = counts_to_bounds(prefixes.value_lengths().to_numpy())
    key_order = np.argsort(keys, kind="stable")
    postings = owners(key_bounds)[key_order]
    list_starts = np.searchsorted(keys[key_order], keys)
    n_preceding = np.argsort(key_order) - list_starts

    for doc in np.flatnonzero(segment_sums(n_preceding, key_bounds)):
        key_slice = slice(key_bounds[doc], key_bounds[doc + 1])
        candidates = np.flatnonzero(
            np.bincount(
                postings[concat_ranges(list_starts[key_slice], n_preceding[key_slice])]
            )
        )
        candidates = candidates[
            (components[candidates] != components[doc])
            & verifier.may_match(doc, candidates)
        ]
        matches = np.count_nonzero(signatures[candidates] == signatures[doc], axis=1)
        candidates = candidates[np.argsort(-matches)][
            : np.count_nonzero(matches >= min_matches)
        ]
        # Verify the best candidate first: merging with its component usually prunes most others.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[components[batch] != components[doc]]
            if len(batch) and len(
                duplicates := batch[verifier.are_similar(doc, batch)]
            ):
                ids_to_merge = components[np.append(duplicates, doc)]
                components[np.isin(components, ids_to_merge)] = ids_to_merge.min()
    return components


class _JaccardVerifier:
    """Checks exact Jaccard similarity of one set against many, using a mask of its shingles."""

    def __init__(self, sets: ShingleSets, percent: int) -> None:
        self._bounds = sets.bounds
        self._sizes = sets.sizes
        self._percent = percent
        self._shingles = pa.array(sets.values).dictionary_encode().indices.to_numpy()
        self._is_marked = np.zeros(len(self._shingles), bool)
        self._n_common = segment_sums(
            np.bincount(self._shingles)[self._shingles] > 1, sets.bounds
        )

    def may_match(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Prefilter by an upper bound on overlap: only shingles in multiple sets can be shared."""
        return self._suffices(
            np.minimum(self._n_common[doc], self._n_common[candidates]), doc, candidates
        )

    def are_similar(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose similarity to `doc` meets the threshold."""
        doc_shingles = self._shingles[self._bounds[doc] : self._bounds[doc + 1]]
        sizes = self._sizes[candidates]
        self._is_marked[doc_shingles] = True
        is_shared = self._is_marked[
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_marked[doc_shingles] = False
        return self._suffices(
            segment_sums(is_shared, counts_to_bounds(sizes)), doc, candidates
        )

    def _suffices(
        self, overlap: np.ndarray, doc: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[doc] + self._sizes[candidates] - overlap
        )
