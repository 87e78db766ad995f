"""Generate predictions from raw text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, sort_array, struct

from faultsift.operators.boosting import TreeClassifier
from faultsift.operators.features import FeatureModel
from faultsift.operators.preprocessing import Tokenizer


def predict_from_tokens(
    df: DataFrame,
    feature_model: FeatureModel,
    classifier: TreeClassifier,
    output_col: str,
) -> DataFrame:
    """Add only the predicted label, as `output_col`, to a DataFrame that already has `tokens`."""
    scored_df = classifier.with_margins(
        feature_model.transform(df, "_features"), "_features", output_col
    )
    return scored_df.withColumn(
        output_col, classifier.predicted_label(output_col)
    ).drop("_features")


@dataclass(frozen=True)
class Scorer:
    """An inference pipeline of a tokenizer and its matching feature model and classifier."""

    tokenizer: Tokenizer
    features: FeatureModel
    classifier: TreeClassifier

    def with_features(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the `tokens` and `features` columns."""
        return self.features.transform(self.tokenizer.with_tokens(df, text_col))

    def transform(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `margins`, `predicted_label`, `probabilities` and `confidence` to every row.

        Null text yields no tokens and is scored like an empty string. Rows are not shuffled.
        """
        return self.classifier.transform(self.with_features(df, text_col)).drop(
            "tokens", "features"
        )

    def top_labels(
        self, df: DataFrame, k: int = 3, text_col: str = "text"
    ) -> DataFrame:
        """Explode each row into its top `k` predicted classes.

        Adds `rank`, `class_index`, `predicted_label` and `probability`. Probabilities are
        normalized over all classes, not just the top `k`.
        """
        sorted_classes = sort_array(
            F.transform(
                "margins",
                lambda m, i: struct((0.0 - m).alias("lead"), i.alias("index")),
            )
        )
        top_k = posexplode(F.slice(sorted_classes["index"], 1, k)).alias(
            "rank", "class_index"
        )
        class_index = col("class_index")
        return (
            self.transform(df, text_col)
            .select(*df.columns, "probabilities", top_k)
            .withColumn("rank", col("rank") + 1)
            .withColumn("predicted_label", self.classifier.labels.decode(class_index))
            .withColumn("probability", get("probabilities", class_index))
            .drop("probabilities")
        )
