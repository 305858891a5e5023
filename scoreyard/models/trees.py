"""A weighted ensemble of regression trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from scoreyard.layouts import Layout
from scoreyard.models.base import Model

_WORD_BITS = 32
# Rows per lookup chunk, sized to keep the working arrays in the CPU cache.
_CHUNK_ROWS = 512

LeafLookup = Callable[[Sequence[np.ndarray]], Iterator[np.ndarray]]


class _Leaf(NamedTuple):
    """A leaf's per-feature bounds, `above < input <= at_most`, and its weighted value."""

    above: tuple[float, ...]
    at_most: tuple[float, ...]
    value: float


@dataclass(frozen=True)
class TreeModel(Model):
    """A tree ensemble that predicts the weighted sum of the `leaf_value` reached in each tree.

    Traversal starts at node 0 and follows `left_no` if feature `feature_no` is at most `threshold`,
    otherwise `right_no`. A node without `left_no` is a leaf.
    """

    kind = "trees"
    parameter_schema = (
        "tree_weights array<double>, nodes array<struct<tree_no int, node_no int, feature_no int,"
        " threshold double, left_no int, right_no int, leaf_value double>>"
    )

    tree_weights: Sequence[float]
    nodes: Sequence[Mapping[str, Any]]

    def score(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add the `prediction` column."""
        return df.withColumn("prediction", self.predictor()(*self.inputs(layout)))

    def predictor(self) -> Callable[..., Column]:
        """Build a vectorised UDF that computes the prediction from the feature columns.

        As a SQL expression, thousands of branches take seconds to plan for every micro-batch and
        exceed the JVM's method size limit for JIT compilation.
        """
        lookup_leaves = self.leaf_lookup()

        @arrow_udf(DoubleType())
        def tree_sum(*inputs: pa.Array) -> pa.Array:
            columns = [column.to_numpy(zero_copy_only=False) for column in inputs]
            predictions = [terms.sum(axis=1) for terms in lookup_leaves(columns)]
            return pa.array(np.concatenate([np.empty(0), *predictions]))

        return tree_sum

    def leaf_lookup(self) -> LeafLookup:
        """Build a function that takes feature columns and yields weighted leaf values in chunks.

        Each chunk has one row per input row and one column per 32-bit word of leaves; `last_terms`
        gives each tree's last column. For each bin between a feature's thresholds, a bitmask marks
        the reachable leaves, and ANDing a row's masks leaves one bit set per tree. This adapts the
        bit vectors of QuickScorer (Lucchese et al., SIGIR 2015). The closure captures only arrays,
        so this package doesn't need to be installed on the executors.
        """
        n_features = len(self.features)
        unreachable_leaf = _Leaf((inf,) * n_features, (inf,) * n_features, 0.0)
        padded_leaves = [
            leaf
            for tree in self._leaves
            for leaf in tree + [unreachable_leaf] * (-len(tree) % _WORD_BITS)
        ]
        lower, upper, values = map(np.array, zip(*padded_leaves))
        bin_edges = [np.unique([*column, inf]) for column in upper.T]
        masks = [
            np.packbits(
                (low < edges[:, None]) & (edges[:, None] <= high), 1, "little"
            ).view("<u4")
            for low, high, edges in zip(lower.T, upper.T, bin_edges, strict=True)
        ]
        # Only one word per tree has a bit set; the others index the zero padded after their leaves.
        term_values = np.pad(values.reshape(-1, _WORD_BITS), [(0, 0), (0, 1)]).ravel()
        word_offsets = np.arange(0, len(term_values), _WORD_BITS + 1)

        def lookup_leaves(inputs: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
            bin_indices = [
                np.searchsorted(edges[:-1], column)
                for edges, column in zip(bin_edges, inputs, strict=True)
            ]
            for start in range(0, len(inputs[0]), _CHUNK_ROWS):
                chunk = slice(start, start + _CHUNK_ROWS)
                leaf_mask = masks[0][bin_indices[0][chunk]]
                for mask, indices in zip(masks[1:], bin_indices[1:], strict=True):
                    leaf_mask &= mask[indices[chunk]]
                yield term_values.take(word_offsets + np.bitwise_count(leaf_mask - 1))

        return lookup_leaves

    @property
    def last_terms(self) -> np.ndarray:
        """The index of each tree's last column in a chunk from `leaf_lookup`."""
        return np.cumsum([-(-len(tree) // _WORD_BITS) for tree in self._leaves]) - 1

    @cached_property
    def _leaves(self) -> list[list[_Leaf]]:
        unvisited = {(node["tree_no"], node["node_no"]): node for node in self.nodes}
        self._require(len(unvisited) == len(self.nodes), "a node number is used twice")
        self._require(
            {tree_no for tree_no, _ in unvisited} == set(range(len(self.tree_weights))),
            "it needs one weight per tree",
        )
        return [
            list(self._walk(tree_no, unvisited))
            for tree_no in range(len(self.tree_weights))
        ]

    def _walk(self, tree_no: int, unvisited: dict) -> Iterator[_Leaf]:
        stack = [(0, (-inf,) * len(self.features), (inf,) * len(self.features))]
        while stack:
            node_no, lower, upper = stack.pop()
            node = unvisited.pop((tree_no, node_no), None)
            self._require(node is not None, "a node is missing or has two parents")
            if node.get("left_no") is None:
                yield _Leaf(
                    lower, upper, self.tree_weights[tree_no] * node["leaf_value"]
                )
                continue
            feature = node["feature_no"]
            threshold = node["threshold"]
            self._require(
                0 <= feature < len(self.features), "a node tests an unknown feature"
            )
            self._require(-inf < threshold < inf, "thresholds must be finite numbers")
            left_upper = _replace_at(upper, feature, min(upper[feature], threshold))
            right_lower = _replace_at(lower, feature, max(lower[feature], threshold))
            stack.append((node["left_no"], lower, left_upper))
            stack.append((node["right_no"], right_lower, upper))

    def _validate(self) -> None:
        self._require(
            bool(self.features and self.tree_weights), "it has no features or trees"
        )
        self._require_finite(
            (leaf.value for tree in self._leaves for leaf in tree), "leaves"
        )


def _replace_at(
    values: tuple[float, ...], index: int, value: float
) -> tuple[float, ...]:
    return (*values[:index], value, *values[index + 1 :])
