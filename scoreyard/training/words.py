"""Bag-of-words text classifier."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, crc32, explode

from scoreyard.functions.text import words
from scoreyard.layouts import Layout
from scoreyard.models import HashedWordModel
from scoreyard.models.linear import concat_text_fields
from scoreyard.training.examples import NoTrainingRowsError


def fit_word_model(
    rows: DataFrame, layout: Layout, label: str, name: str, n_buckets: int = 1 << 20
) -> HashedWordModel:
    """Fit multinomial naive Bayes for a 0/1 label on all words in the layout's text fields.

    Feature hashing into `n_buckets` bounds the model size without dropping any words. Each bucket's
    weight is its log-likelihood ratio of label 1 to label 0, with add-one smoothing. Training needs
    a single word count, whereas logistic regression would need dozens of passes.
    """
    is_positive = col(label) == 1
    count_exprs = [
        count_if(is_positive).alias("ones"),
        count_if(~is_positive).alias("zeros"),
    ]
    class_counts = rows.agg(*count_exprs).first()
    if not any(class_counts):
        raise NoTrainingRowsError(name)
    bucket_counts = (
        rows.select(label, explode(words(concat_text_fields(layout))).alias("word"))
        .groupBy((crc32("word") % n_buckets).alias("bucket"))
        .agg(*count_exprs)
        .toArrow()
        .sort_by("bucket")
    )
    pos_counts, neg_counts = (
        bucket_counts[column].to_numpy() + 1 for column in ("ones", "zeros")
    )
    weights = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    prior_log_odds = math.log((class_counts.ones + 1) / (class_counts.zeros + 1))
    buckets = bucket_counts["bucket"].cast("string").to_pylist()
    return HashedWordModel(name, buckets, weights.tolist(), prior_log_odds, n_buckets)
