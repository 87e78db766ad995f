"""Classifier evaluation metrics.

Every function takes scored rows with a non-null `label`. Labels are compared exactly, so a label
unknown to the classifier always counts as misclassified. Rows are aggregated before any window
function runs, so a class or product with a third of all rows does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    posexplode_outer,
    rint,
    try_divide,
)

from faultsift.functions import margins
from faultsift.operators.labels import LabelIndex
from faultsift.operators.partitioning import top_k
from faultsift.sources import tables

# Probabilities are rounded to this many decimal places before comparison.
_DECIMALS = 9
_AUC_BANDS = 10_000


def _is_correct(prediction_col: str = "predicted_label") -> Column:
    return col(prediction_col) == col("label")


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _build_label_table(scored_df: DataFrame, labels: LabelIndex) -> DataFrame:
    schema = "class_index int, label string"
    return tables.from_rows(scored_df.sparkSession, enumerate(labels.labels), schema)


def accuracy_by(scored_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `n_rows`, `n_correct` and `accuracy` for each group."""
    return (
        scored_df.groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), count_if(_is_correct()).alias("n_correct"))
        .withColumn("accuracy", try_divide("n_correct", "n_rows"))
    )


def count_correct(scored_df: DataFrame, *prediction_cols: str) -> tuple[int, list[int]]:
    """Return the row count and the number of correct predictions in each prediction column."""
    row_count, *correct_counts = scored_df.agg(
        count("*"), *(count_if(_is_correct(name)) for name in prediction_cols)
    ).first()
    if row_count == 0:
        raise ValueError("There is no labelled row to measure accuracy on")
    return row_count, correct_counts


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count each observed (label, prediction) pair and compute its share of the label's rows."""
    pair_counts_df = scored_df.groupBy("label", "predicted_label").agg(
        count("*").alias("n_rows")
    )
    label_total = F.sum("n_rows").over(Window.partitionBy("label"))
    return pair_counts_df.withColumn("label_share", col("n_rows") / label_total)


def class_metrics(scored_df: DataFrame, labels: LabelIndex) -> DataFrame:
    """Compute precision, recall and F1 for every label known to the classifier or present in the data."""
    # Unpivot so that each row counts once for its true label and once for its predicted label.
    stacked_df = scored_df.selectExpr(
        """stack(2, label, true, false, label = predicted_label,
                    predicted_label, false, true, false)
           AS (label, n_true, n_predicted, n_correct)"""
    )
    known_labels_df = _build_label_table(scored_df, labels).select("label")
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    return (
        stacked_df.unionByName(known_labels_df, allowMissingColumns=True)
        .groupBy("label")
        .agg(*(count_if(name).alias(name) for name in stacked_df.columns[1:]))
        .withColumn("precision", _ratio_or_zero(n_correct, n_predicted))
        .withColumn("recall", _ratio_or_zero(n_correct, n_true))
        .withColumn("f1", _ratio_or_zero(2 * n_correct, n_true + n_predicted))
    )


def class_auc(scored_df: DataFrame, labels: LabelIndex) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class. Ties count as half.

    Probabilities are bucketed into narrow bands to avoid sorting a whole class in one task. Pairs
    within a band are counted directly, and pairs across bands are derived from the band totals.
    """
    positives = col("n_positive")
    negatives = col("n_negative")
    totals = [
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
    ]
    is_positive = col("label") == labels.decode(col("class_index"))
    by_value_df = (
        scored_df.select(
            "label", posexplode_outer("probabilities").alias("class_index", "value")
        )
        .groupBy("class_index", rint(col("value") * 10**_DECIMALS).alias("value"))
        .agg(
            count_if(is_positive).alias("n_positive"),
            count_if(~is_positive).alias("n_negative"),
        )
        .withColumn("band", floor(col("value") / (10**_DECIMALS // _AUC_BANDS)))
    )
    running_negatives = F.sum(negatives).over(
        Window.partitionBy("class_index", "band").orderBy("value")
    )
    by_band_df = (
        by_value_df.withColumn("wins", positives * (running_negatives - negatives / 2))
        .groupBy("class_index", "band")
        .agg(*totals, F.sum("wins").alias("wins"))
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("class_index").orderBy("band"))
        - negatives
    )
    by_class_df = (
        by_band_df.withColumn(
            "wins", col("wins") + positives * negatives_below.cast("double")
        )
        .unionByName(_build_label_table(scored_df, labels), allowMissingColumns=True)
        .groupBy("class_index")
        .agg(*totals, F.sum("wins").alias("wins"))
        .fillna(0)
    )
    return by_class_df.select(
        labels.decode(col("class_index")).alias("label"),
        positives,
        negatives,
        try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )


def accuracy_by_round(margins_df: DataFrame, labels: LabelIndex) -> DataFrame:
    """Compute accuracy and log loss for each `round_no` of `TreeClassifier.margins_by_round`.

    Log loss is averaged only over rows whose label is known to the classifier.
    """
    true_class = labels.encode(col("label"))
    is_correct = margins.argmax_class().eqNullSafe(true_class)
    return margins_df.groupBy("round_no").agg(
        count("*").alias("n_rows"),
        avg(is_correct.cast("double")).alias("accuracy"),
        avg(margins.log_loss(true_class)).alias("log_loss"),
    )


def confidence_bands(scored_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute accuracy per confidence band, plus cumulative coverage and accuracy at or above it."""
    band = least(floor(col("confidence") * num_bands), lit(num_bands - 1)).cast("int")
    by_band_df = scored_df.groupBy(band.alias("band")).agg(
        count("*").alias("n_rows"),
        avg("confidence").alias("mean_confidence"),
        count_if(_is_correct()).alias("n_correct"),
    )
    cumulative_window = Window.orderBy(desc("band"))
    n_accepted = F.sum("n_rows").over(cumulative_window)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return by_band_df.select(
        "band",
        "n_rows",
        "mean_confidence",
        (col("n_correct") / col("n_rows")).alias("accuracy"),
        (n_accepted / F.sum("n_rows").over(full_window)).alias("coverage"),
        (F.sum("n_correct").over(cumulative_window) / n_accepted).alias(
            "accepted_accuracy"
        ),
    )


def top_confident_errors(scored_df: DataFrame, key_col: str, k: int = 20) -> DataFrame:
    """Return the `k` most confident errors per label, with their `rank`. Ties are broken by `key_col`.

    Correct rows rank last and are dropped afterwards. Filtering them out first would make Spark
    push the filter into the scan and score the rows twice.
    """
    order_by = [_is_correct(), F.round("confidence", _DECIMALS).desc(), key_col]
    return top_k(scored_df, ["label"], order_by, k).where(~_is_correct())


def compare_predictions(
    scored_df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Count, per label, how often both, one or neither prediction is correct, and how often they agree."""
    first_correct = _is_correct(first_col)
    second_correct = _is_correct(second_col)
    return scored_df.groupBy("label").agg(
        count_if(first_correct & second_correct).alias("both_right"),
        count_if(first_correct & ~second_correct).alias(f"only_{first_col}"),
        count_if(~first_correct & second_correct).alias(f"only_{second_col}"),
        count_if(~first_correct & ~second_correct).alias("both_wrong"),
        count_if(col(first_col) == col(second_col)).alias("n_agree"),
    )
