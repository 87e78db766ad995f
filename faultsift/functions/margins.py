"""Compute probabilities, predictions and loss from a named array column of class margins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, expr, get


def _eval_with_max_margin(margins_column: str, sql_expr: str) -> Column:
    """Evaluate `sql_expr` with `top` bound to the maximum margin, computed once per row."""
    return expr(
        f"transform(array(array_max(`{margins_column}`)), top -> {sql_expr})[0]"
    )


def _eval_with_exp_sum(margins_column: str, sql_expr: str) -> Column:
    """Evaluate `sql_expr` with `top` bound as above and `total` to the sum of exp(margin - top).

    Subtracting the maximum margin prevents overflow.
    """
    merge_sql = "(total, margin) -> total + exp(margin - top)"
    return _eval_with_max_margin(
        margins_column,
        f"aggregate(`{margins_column}`, 0D, {merge_sql}, total -> {sql_expr})",
    )


def probabilities(margins_column: str = "margins") -> Column:
    """Return the softmax of the margins."""
    return _eval_with_exp_sum(
        margins_column,
        f"transform(`{margins_column}`, margin -> exp(margin - top) / total)",
    )


def confidence(margins_column: str = "margins") -> Column:
    """Return the highest class probability."""
    return _eval_with_exp_sum(margins_column, "1 / total")


def argmax_class(margins_column: str = "margins", tolerance: float = 0.0) -> Column:
    """Return the index of the largest margin. Ties within `tolerance` go to the lowest index."""
    if tolerance == 0:
        position = array_position(margins_column, array_max(margins_column))
    else:
        is_tied_sql = (
            f"transform(`{margins_column}`, margin -> top - margin <= {tolerance!r}D)"
        )
        position = array_position(
            _eval_with_max_margin(margins_column, is_tied_sql), True
        )
    return (position - 1).cast("int")


def log_loss(class_index: Column, margins_column: str = "margins") -> Column:
    """Return the unclipped negative log probability of a class, or null for a null index."""
    return _eval_with_exp_sum(margins_column, "ln(total) + top") - get(
        margins_column, class_index
    )
