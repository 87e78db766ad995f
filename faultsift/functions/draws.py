"""Deterministic sampling based on a hash of a seed and a row key.

Unlike `rand` and `randomSplit`, the results are independent of row order and partitioning, and
are stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 12345


def uniform(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{seed}:{salt}"), key)
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)


def is_sampled(
    key: Column, salt: str, share: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return true with probability `share`, which must be strictly between 0 and 1."""
    if not 0 < share < 1:
        raise ValueError(f"The {salt} share must lie between 0 and 1, not {share}")
    return uniform(key, salt, seed) < share


def assign_fold(key: Column, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a cross-validation fold from 1 to `n_folds`."""
    if n_folds < 2:
        raise ValueError(f"Cross validation needs at least 2 folds, not {n_folds}")
    return (floor(uniform(key, "fold", seed) * n_folds) + 1).cast("int")


def subset(
    key: Column,
    test_share: float = 0.2,
    validation_share: float = 0.1,
    watch_share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each row to the `test`, `validation`, `watch` or `fit` split.

    Each share is a fraction of the rows not assigned to an earlier split.
    """
    return (
        when(is_sampled(key, "test", test_share, seed), "test")
        .when(is_sampled(key, "validation", validation_share, seed), "validation")
        .when(is_sampled(key, "watch", watch_share, seed), "watch")
        .otherwise("fit")
    )
