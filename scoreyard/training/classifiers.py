"""Binary classifiers trained with MLlib. Labels must be 0.0 or 1.0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, stddev_pop, when

from scoreyard.layouts import Layout
from scoreyard.models import LinearModel, NetworkModel
from scoreyard.models.mllib import from_mllib
from scoreyard.operators.preparation import feature_vector
from scoreyard.operators.shaping import repartition_if_needed
from scoreyard.training.examples import NoTrainingRowsError, require_rows


def fit_logistic(
    rows: DataFrame,
    layout: Layout,
    label: str,
    name: str,
    penalty: float,
    l1_share: float,
    max_iterations: int,
    tolerance: float = 1e-6,
) -> LinearModel:
    """Fit an elastic-net logistic regression.

    The penalty applies to the weights of the standardised features, not to the intercept. The
    returned model expects unscaled features.
    """
    estimator = LogisticRegression(
        labelCol=label,
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
        tol=tolerance,
    )
    train_df = require_rows(rows, name).select(
        label, feature_vector(layout.feature_columns)
    )
    return from_mllib(estimator.fit(train_df), name, layout.features)


def fit_network(
    rows: DataFrame,
    layout: Layout,
    label: str,
    name: str,
    hidden_layers: Sequence[int],
    seed: int,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> NetworkModel:
    """Fit a multilayer perceptron with sigmoid hidden layers, a softmax output and log loss.

    Each iteration scans the data, so features are standardised to converge in far fewer iterations.
    The returned model expects unscaled features.
    """
    columns = layout.feature_columns
    n_rows, means, stddevs = rows.agg(
        count("*"),
        array(*map(avg, columns)),
        array(
            *(when(F.min(c) < F.max(c), stddev_pop(c)).otherwise(1.0) for c in columns)
        ),
    ).first()
    if not n_rows:
        raise NoTrainingRowsError(name)
    standardised = [
        (col(c) - m) / s for c, m, s in zip(columns, means, stddevs, strict=True)
    ]
    train_df = repartition_if_needed(rows.select(label, *columns))
    estimator = MultilayerPerceptronClassifier(
        labelCol=label,
        layers=[len(columns), *hidden_layers, 2],
        maxIter=max_iterations,
        tol=tolerance,
        seed=seed,
    )
    mllib_model = estimator.fit(train_df.select(label, feature_vector(standardised)))
    return _fold_input_scaling(
        from_mllib(mllib_model, name, layout.features), means, stddevs
    )


def _fold_input_scaling(
    model: NetworkModel, means: Sequence[float], stddevs: Sequence[float]
) -> NetworkModel:
    """Fold input standardisation into the weights and biases of the network's first layer."""
    first_layer, *other_layers = model.layer_matrices()
    weights = first_layer[:-1] / np.array(stddevs)[:, None]
    biases = first_layer[-1] - np.array(means) @ weights
    return replace(
        model,
        weights=np.concatenate([weights, biases, *other_layers], axis=None).tolist(),
    )
