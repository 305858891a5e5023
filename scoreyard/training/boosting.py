"""Gradient-boosted regression trees with squared loss, using one of two training methods.

`mllib` supports any number of features but scans the data once per level of every tree: 450 scans
for 90 trees of depth 5. `histogram` needs two scans. Trees depend only on a row's bin indices, and
under squared loss, rows with the same indices can be replaced by their count and mean label without
changing any split or leaf. Spark therefore aggregates the rows into histogram cells, and the trees
are fitted to those. This scales to any number of rows, but at most four features of 32 bins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Literal, NamedTuple

import numpy as np
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from scoreyard.functions.formulas import bucket_index
from scoreyard.layouts import Layout, numeric_layout
from scoreyard.models import TreeModel
from scoreyard.models.mllib import from_mllib
from scoreyard.operators.binning import compute_quantile_bins
from scoreyard.operators.preparation import feature_vector
from scoreyard.storage.scratch import get_checkpoint_folder
from scoreyard.training.examples import NoTrainingRowsError, require_rows

MAX_HISTOGRAM_CELLS = 1 << 20

_QUANTILES_PER_BIN = 16


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters and training method. Defaults match MLlib's."""

    n_trees: int
    max_depth: int = 5
    step: float = 0.1
    max_bins: int = 32
    method: Literal["mllib", "histogram"] = "mllib"

    def __post_init__(self) -> None:
        if self.method not in ("mllib", "histogram"):
            raise ValueError(
                f"the method must be 'mllib' or 'histogram', not {self.method!r}"
            )


class _Histogram(NamedTuple):
    """Per-feature bin boundaries, and each non-empty cell's bins, row count and mean target."""

    boundaries: list[list[float]]
    bins: np.ndarray
    counts: np.ndarray
    means: np.ndarray


def fit_boosted_trees(
    rows: DataFrame,
    layout: Layout,
    label: str,
    name: str,
    boosting: BoostingParams,
    seed: int = 0,
) -> TreeModel:
    """Fit the first tree to the label with weight 1, and subsequent trees to the residuals."""
    if boosting.method == "mllib":
        return _fit_with_mllib(rows, layout, label, name, boosting, seed)
    boundaries = _compute_bin_boundaries(
        rows, layout.feature_columns, boosting.max_bins, name
    )
    histogram = _build_histogram(rows, boundaries, col(label))
    weights = [1.0] + [boosting.step] * (boosting.n_trees - 1)
    nodes = _fit_trees_on_histogram(
        histogram, dict(enumerate(weights)), boosting.max_depth
    )
    return TreeModel(name, layout.features, weights, nodes)


def extend_boosted_trees(
    rows: DataFrame,
    model: TreeModel,
    layout: Layout,
    label: str,
    name: str,
    boosting: BoostingParams,
) -> TreeModel:
    """Warm-start from `model`, keeping its trees and fitting additional ones to its residuals."""
    if boosting.method == "mllib":
        return _extend_with_mllib(
            rows, replace(model, model_name=name), layout, label, boosting
        )
    boundaries = _compute_bin_boundaries(
        rows, model.inputs(layout), boosting.max_bins, name
    )
    residual = col(label) - col("prediction")
    histogram = _build_histogram(model.score(rows, layout), boundaries, residual)
    new_weights = {
        len(model.tree_weights) + i: boosting.step for i in range(boosting.n_trees)
    }
    nodes = [
        *model.nodes,
        *_fit_trees_on_histogram(histogram, new_weights, boosting.max_depth),
    ]
    return TreeModel(
        name, model.features, [*model.tree_weights, *new_weights.values()], nodes
    )


def _compute_bin_boundaries(
    rows: DataFrame, columns: Sequence[str], max_bins: int, model_name: str
) -> dict[str, list[float]]:
    """Compute the distinct bin boundaries of every column in a single scan."""
    if max_bins ** len(columns) > MAX_HISTOGRAM_CELLS:
        raise ValueError(
            f"over {MAX_HISTOGRAM_CELLS} cells of bins need the method 'mllib'"
        )
    quantiles = sorted(
        compute_quantile_bins(rows, columns, max_bins * _QUANTILES_PER_BIN).collect()
    )
    if not quantiles:
        raise NoTrainingRowsError(model_name)
    return {
        name: _downsample_quantiles(
            [row.boundary for row in quantiles if row.feature == name], max_bins
        )
        for name in columns
    }


def _downsample_quantiles(quantiles: list[float], max_bins: int) -> list[float]:
    """Downsample at the smallest stride that fits `max_bins`, so frequent values don't waste bins."""
    strides = range(1, _QUANTILES_PER_BIN + 1)
    candidates = (sorted(set(quantiles[stride - 1 :: stride])) for stride in strides)
    return next(boundaries for boundaries in candidates if len(boundaries) < max_bins)


def _build_histogram(
    rows: DataFrame, boundaries: dict[str, list[float]], target: Column
) -> _Histogram:
    """Build the histogram in one scan, sorting its cells so the trees don't depend on task order."""
    bin_columns = [
        bucket_index(name, edges).alias(f"bin_{name}")
        for name, edges in boundaries.items()
    ]
    cells = (
        rows.groupBy(*bin_columns)
        .agg(F.count("*").alias("n"), avg(target).alias("mean"))
        .toArrow()
    )
    cells = cells.sort_by([(name, "ascending") for name in cells.column_names])
    *cell_bins, counts, means = (column.to_numpy() for column in cells.columns)
    return _Histogram(
        list(boundaries.values()),
        np.array(cell_bins, "intp"),
        counts.astype(float),
        means,
    )


def _fit_trees_on_histogram(
    histogram: _Histogram, weights: dict[int, float], max_depth: int
) -> list[dict]:
    """Fit one tree per `tree_no` in `weights` to the running residuals and return all nodes."""
    nodes: list[dict] = []
    residuals = histogram.means.copy()

    def build_subtree(
        tree_no: int, node_ids: Iterator[int], cells: np.ndarray, depth: int
    ) -> int:
        node = {"tree_no": tree_no, "node_no": next(node_ids)}
        nodes.append(node)
        bins = histogram.bins[:, cells]
        counts = histogram.counts[cells]
        split = (
            _find_best_split(bins, counts, residuals[cells])
            if depth < max_depth
            else None
        )
        if split is None:
            # As in MLlib, trees after the first fit the negative gradient: twice the residual.
            mean_residual = float(counts @ residuals[cells] / counts.sum())
            node["leaf_value"] = mean_residual * (2 if tree_no else 1)
            residuals[cells] -= weights[tree_no] * node["leaf_value"]
        else:
            feature_no, split_bin = split
            left_mask = bins[feature_no] <= split_bin
            node["feature_no"] = feature_no
            node["threshold"] = histogram.boundaries[feature_no][split_bin]
            node["left_no"] = build_subtree(
                tree_no, node_ids, cells[left_mask], depth + 1
            )
            node["right_no"] = build_subtree(
                tree_no, node_ids, cells[~left_mask], depth + 1
            )
        return node["node_no"]

    for tree_no in weights:
        build_subtree(tree_no, count(), np.arange(len(residuals)), 0)
    return nodes


def _find_best_split(
    bins: np.ndarray, counts: np.ndarray, residuals: np.ndarray
) -> tuple[int, int] | None:
    """Return the (feature, last left bin) that most reduces squared error, or None if none does."""
    n_rows, n_bins = counts.sum(), bins.max() + 1
    deviations = counts * (residuals - counts @ residuals / n_rows)
    n_left = np.cumsum(
        [np.bincount(feature, counts, n_bins) for feature in bins], axis=1
    )
    sum_left = np.cumsum(
        [np.bincount(feature, deviations, n_bins) for feature in bins], axis=1
    )
    size_product = n_left * (n_rows - n_left)
    gains = np.divide(
        sum_left**2,
        size_product,
        out=np.zeros_like(size_product),
        where=size_product > 0,
    )
    return divmod(int(gains.argmax()), int(n_bins)) if gains.max() > 0 else None


def _fit_with_mllib(
    rows: DataFrame,
    layout: Layout,
    label: str,
    name: str,
    boosting: BoostingParams,
    seed: int,
) -> TreeModel:
    # MLlib truncates lineage every few trees, but only if a checkpoint directory is set.
    get_checkpoint_folder(rows.sparkSession)
    estimator = GBTRegressor(
        labelCol=label,
        maxIter=boosting.n_trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.step,
        maxBins=boosting.max_bins,
        seed=seed,
    )
    train_df = require_rows(rows, name).select(
        label, feature_vector(layout.feature_columns)
    )
    return from_mllib(estimator.fit(train_df), name, layout.features)


def _extend_with_mllib(
    rows: DataFrame,
    model: TreeModel,
    layout: Layout,
    label: str,
    boosting: BoostingParams,
) -> TreeModel:
    """Fit one tree at a time to the negative gradient, since MLlib has no warm start."""
    input_layout = numeric_layout(*model.inputs(layout))
    single_tree_params = replace(boosting, n_trees=1)
    negative_gradient = 2 * (col(label) - col("prediction"))
    for tree_no in range(
        len(model.tree_weights), len(model.tree_weights) + boosting.n_trees
    ):
        train_df = model.score(rows, layout).withColumn(label, negative_gradient)
        tree = _fit_with_mllib(
            train_df,
            input_layout,
            label,
            model.model_name,
            single_tree_params,
            seed=tree_no,
        )
        nodes = [*model.nodes, *(node | {"tree_no": tree_no} for node in tree.nodes)]
        model = replace(
            model, tree_weights=[*model.tree_weights, boosting.step], nodes=nodes
        )
    return model
