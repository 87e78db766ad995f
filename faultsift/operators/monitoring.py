"""Monitoring metrics for incoming fault reports and for drift against the saved models.

Texts are tokenised and scored before any shuffle. Duplicate deliveries and outdated revisions are
dropped afterwards, so that only a few small columns are shuffled and the text is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    size,
    struct,
    trunc,
    when,
    zip_with,
)

from faultsift.operators.lookup import look_up_tokens
from faultsift.operators.partitioning import materialize, add_row_number_and_lag
from faultsift.operators.preprocessing import Tokenizer, ensure_tokens_computed_once
from faultsift.operators.scoring import Scorer, predict_from_tokens
from faultsift.operators.tfidf import TfidfModel
from faultsift.operators.word_vectors import WordVectors


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(col(timestamp_col).cast("date"), "week")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def get_latest_revisions(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports to their latest revision, with partial aggregation before the shuffle."""
    version = struct(*reports_df.drop("report_id").columns)
    latest_df = reports_df.groupBy("report_id").agg(
        max_by(version, "revision").alias("version")
    )
    return latest_df.select("report_id", "version.*")


def fault_trends(reports_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the distribution of predicted faults per product and week of `sent_at`."""
    week = week_start("sent_at").alias("week")
    scored_df = scorer.transform(reports_df).select(
        "report_id", "revision", "product", week, "predicted_label", "confidence"
    )
    weekly_total = F.sum(count("*")).over(Window.partitionBy("product", "week"))
    return (
        get_latest_revisions(scored_df)
        .groupBy("product", "week", "predicted_label")
        .agg(
            count("*").alias("n_reports"),
            (count("*") / weekly_total).alias("share"),
            avg("confidence").alias("mean_confidence"),
        )
    )


def repeat_faults(reports_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Link each report to its account's previous report of the same predicted fault.

    Fleet accounts skew the data, so their reports are numbered across many tasks instead of in a
    single window partition.
    """
    scored_df = scorer.transform(reports_df).select(
        "report_id", "revision", "account_id", "received_at", "predicted_label"
    )
    latest_df = materialize(
        get_latest_revisions(scored_df).where(col("account_id").isNotNull())
    )
    numbered_df = add_row_number_and_lag(
        latest_df, ["account_id", "predicted_label"], ["received_at", "report_id"]
    )
    time_since_previous = col("received_at") - col("previous.received_at")
    return numbered_df.select(
        "report_id",
        "account_id",
        "predicted_label",
        col("place").alias("occurrence"),
        col("previous.report_id").alias("previous_report_id"),
        time_since_previous.cast("interval second")
        .cast("bigint")
        .alias("seconds_since"),
    )


def vocabulary_coverage(
    reports_df: DataFrame, tokenizer: Tokenizer, tfidf: TfidfModel, vectors: WordVectors
) -> DataFrame:
    """Count each model's in-vocabulary tokens and new out-of-vocabulary terms by month received."""
    tfidf_vocab_df = tfidf.terms.where("n = 1 AND idf > 0").select(
        "term", lit(True).alias("tfidf")
    )
    vector_vocab_df = vectors.vectors.select("term", lit(True).alias("vector"))
    tokens_df = look_up_tokens(
        ensure_tokens_computed_once(tokenizer.with_tokens(reports_df)),
        tfidf_vocab_df.join(vector_vocab_df, "term", "full"),
        struct("tfidf", "vector"),
        "known",
    )
    oov_tokens = zip_with(
        "tokens", "known", lambda token, known: when(known.isNull(), token)
    )
    revisions_df = materialize(
        tokens_df.select(
            "report_id",
            "revision",
            month_start("received_at").alias("month"),
            size("tokens").alias("n_tokens"),
            size(array_compact("known.tfidf")).alias("tfidf_known"),
            size(array_compact("known.vector")).alias("vector_known"),
            array_distinct(array_compact(oov_tokens)).alias("unknown"),
        ).distinct()
    )
    monthly_totals_df = revisions_df.groupBy("month").agg(
        count("*").alias("n_rows"),
        *(
            F.sum(name).alias(name)
            for name in ("n_tokens", "tfidf_known", "vector_known")
        ),
        count_if(col("tfidf_known") + col("vector_known") == 0).alias("blind_rows"),
    )
    new_terms_df = (
        revisions_df.select("month", explode("unknown").alias("term"))
        .groupBy("term")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(count("*").alias("new_terms"))
    )
    return monthly_totals_df.join(new_terms_df, "month", "left").fillna(0)


def lexicon_change_impact(
    reports_df: DataFrame, scorer: Scorer, new_tokenizer: Tokenizer
) -> DataFrame:
    """Compare the same models' predictions before and after switching to `new_tokenizer`.

    Returns (label_before, label_after, n_reports, n_retokenized).
    """

    def predict_labels(
        df: DataFrame, tokenizer: Tokenizer, output_col: str
    ) -> DataFrame:
        df = ensure_tokens_computed_once(tokenizer.with_tokens(df))
        return predict_from_tokens(df, scorer.features, scorer.classifier, output_col)

    before_df = predict_labels(reports_df, scorer.tokenizer, "label_before")
    after_df = predict_labels(
        before_df.withColumnRenamed("tokens", "tokens_before"),
        new_tokenizer,
        "label_after",
    )
    comparison_df = after_df.select(
        "report_id",
        "revision",
        "label_before",
        "label_after",
        (col("tokens") != col("tokens_before")).alias("retokenized"),
    )
    return (
        get_latest_revisions(comparison_df)
        .groupBy("label_before", "label_after")
        .agg(
            count("*").alias("n_reports"),
            count_if("retokenized").alias("n_retokenized"),
        )
    )
