"""Fitted models as small, validated value objects that score batch and streaming DataFrames."""

from scoreyard.models.base import Model, ModelError
from scoreyard.models.clusters import ClusterModel
from scoreyard.models.linear import HashedWordModel, LinearModel, WordModel
from scoreyard.models.network import NetworkModel
from scoreyard.models.trees import TreeModel

__all__ = [
    "ClusterModel",
    "HashedWordModel",
    "LinearModel",
    "Model",
    "ModelError",
    "NetworkModel",
    "TreeModel",
    "WordModel",
]
