"""Multiclass gradient-boosted trees on DataFrames.

MLlib's boosted trees only support binary classification, are limited to depth 30 and expect dense
features. This implementation minimises softmax log loss with second-order splits and regularised
leaves (Chen and Guestrin, 2016), supports DART dropout (Rashmi and Gilad-Bachrach, 2015), and
accepts sparse vectors of any dimension.

`training_set` bins the features, `booster` runs the boosting loop, `growth` grows each round's
trees with Spark jobs, `tuning` compares hyperparameters and `classifier` runs inference.
"""

from faultsift.operators.boosting.booster import Booster, Run, fit_classifier
from faultsift.operators.boosting.classifier import TreeClassifier
from faultsift.operators.boosting.settings import BoostingSettings, parameter_grid
from faultsift.operators.boosting.training_set import TrainingSet

__all__ = [
    "Booster",
    "BoostingSettings",
    "Run",
    "TrainingSet",
    "TreeClassifier",
    "fit_classifier",
    "parameter_grid",
]
