"""Hyperparameters for gradient boosting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from faultsift.functions.draws import DEFAULT_SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are the standard settings for fault texts.

    Attributes:
        learning_rate: Shrinkage factor applied to every leaf score.
        rounds: Number of boosting rounds. Each round adds one tree per class.
        max_depth: Maximum number of splits from the root to a leaf.
        min_child_weight: Minimum hessian sum required on each side of a split.
        l1: L1 regularization on leaf scores.
        l2: L2 regularization on leaf scores.
        min_gain: Gain that a split must exceed.
        positive_weight: Sample weight for class 1, the minority class in binary classification.
        row_share: Fraction of rows sampled independently for each tree.
        feature_share: Fraction of features sampled independently for each tree.
        watch_share: Fraction of rows held out for validation and never used to fit trees.
        early_stopping_rounds: Stop after this many rounds without an improvement in validation
            loss; 0 disables early stopping.
        drop_rate: Probability that an earlier round is dropped while new trees are fitted (DART).
        skip_drop: Probability of skipping dropout for a round.
        max_bins: Maximum number of thresholds tried per feature.
        max_rows: Maximum number of rows used to fit trees, which bounds training time and tree
            size. Larger tables are downsampled by key hash. Evaluation still uses all rows.
        seed: Random seed for all sampling.
    """

    learning_rate: float = 0.1
    rounds: int = 50
    max_depth: int = 300
    min_child_weight: float = 3.0
    l1: float = 0.01
    l2: float = 1.0
    min_gain: float = 0.0
    positive_weight: float = 1.0
    row_share: float = 0.8
    feature_share: float = 0.8
    watch_share: float = 0.1
    early_stopping_rounds: int = 0
    drop_rate: float = 0.1
    skip_drop: float = 0.5
    max_bins: int = 32
    max_rows: int = 250_000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        checks = {
            "learning_rate must be positive": self.learning_rate > 0,
            "positive_weight must be positive": self.positive_weight > 0,
            "rounds, max_depth, max_bins and max_rows must be at least 1": (
                min(self.rounds, self.max_depth, self.max_bins, self.max_rows) >= 1
            ),
            "min_child_weight, l1, l2, min_gain and seed must not be negative": (
                min(self.min_child_weight, self.l1, self.l2, self.min_gain, self.seed)
                >= 0
            ),
            "row_share and feature_share must lie in (0, 1]": (
                0 < self.row_share <= 1 and 0 < self.feature_share <= 1
            ),
            "watch_share must lie in [0, 1)": 0 <= self.watch_share < 1,
            "early stopping needs watched rows": self.watch_share
            or not self.early_stopping_rounds,
            "drop_rate and skip_drop must lie in [0, 1]": (
                0 <= self.drop_rate <= 1 and 0 <= self.skip_drop <= 1
            ),
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    def exact(self) -> BoostingSettings:
        """Return a copy without per-tree sampling, validation or dropout, for auditable trees."""
        return replace(
            self,
            row_share=1.0,
            feature_share=1.0,
            watch_share=0.0,
            early_stopping_rounds=0,
            drop_rate=0.0,
        )


def parameter_grid(
    base: BoostingSettings = BoostingSettings(), **choices: Sequence[float]
) -> list[BoostingSettings]:
    """Return every combination of `choices`, taking all other settings from `base`."""
    return [
        replace(base, **dict(zip(choices, values)))
        for values in product(*choices.values())
    ]


# Default hyperparameter search grid for training (eight combinations).
DEFAULT_GRID_VALUES = {
    "learning_rate": (0.08, 0.1),
    "rounds": (50, 100),
    "max_depth": (300, 500),
}
DEFAULT_PARAM_GRID = tuple(parameter_grid(**DEFAULT_GRID_VALUES))
