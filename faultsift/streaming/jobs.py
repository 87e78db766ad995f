"""Streaming jobs. Each writes to an output directory and can be safely stopped and restarted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.streaming import StreamingQuery

from faultsift.operators import ngram_counts
from faultsift.operators.monitoring import week_start
from faultsift.operators.preprocessing import Tokenizer
from faultsift.operators.scoring import Scorer
from faultsift.plans.current_predictions import CurrentPredictions
from faultsift.sources.batch_table import BatchTable
from faultsift.streaming.arrivals import (
    StreamSchedule,
    deduplicate_stream,
    pre_aggregate_duplicates,
)


def _make_sum_merger(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by `key_columns` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(F.sum(c).alias(c) for c in df.drop(*key_columns).columns)
        )

    return sum_by_key


class ScoredReports:
    """Appends the prediction for each report revision exactly once."""

    def __init__(self, spark: SparkSession, output_dir: str, scorer: Scorer):
        self._scorer = scorer
        self._table = BatchTable(
            spark,
            output_dir,
            """report_id bigint, revision int, received_at timestamp_ntz, text string,
            predicted_label string, probabilities array<double>""",
        )

    def start(self, schedule: StreamSchedule, reports: DataFrame) -> StreamingQuery:
        """Start the job on a stream of fault reports."""
        revisions = reports.select("report_id", "revision", "received_at", "text")

        def score_batch(batch_df: DataFrame) -> DataFrame:
            scored_df = self._scorer.transform(batch_df)
            return scored_df.select(
                *batch_df.columns, "predicted_label", "probabilities"
            )

        unique_revisions = deduplicate_stream(revisions, "report_id", "revision")
        return schedule.start_appending(unique_revisions, self._table, score_batch)

    def read(self) -> DataFrame:
        """Return all predictions written so far."""
        return self._table.read()

    def read_stream(self) -> DataFrame:
        """Return the predictions as a stream for downstream jobs."""
        return self._table.read_stream()


class LatestPredictions:
    """Upserts the prediction for each report's latest revision, regardless of arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str, scorer: Scorer):
        self._current = CurrentPredictions(spark, output_dir, scorer)

    def start(self, schedule: StreamSchedule, reports: DataFrame) -> StreamingQuery:
        """Start the job on a stream of fault reports."""
        return schedule.start(
            reports, lambda batch_df, _: self._current.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        """Return the latest prediction for each report."""
        return self._current.read().drop("first_load", "last_load", "n_writes")


class FaultCounts:
    """Counts new reports by day and predicted fault, and snapshots the totals after each batch."""

    def __init__(self, spark: SparkSession, output_dir: str, scorer: Scorer):
        self._scorer = scorer
        self._table = BatchTable(
            spark,
            output_dir,
            "day date, predicted_label string, n_reports bigint, confidence_sum double",
            _make_sum_merger("day", "predicted_label"),
            snapshot_every=1,
        )

    def start(self, schedule: StreamSchedule, reports: DataFrame) -> StreamingQuery:
        """Start the job on a stream of fault reports, counting each on the day it was sent."""
        day = coalesce("sent_at", "received_at").cast("date").alias("day")
        first_revisions = reports.where(col("revision") == 1).select(
            "report_id", day, "text"
        )

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            return (
                self._scorer.transform(batch_df)
                .groupBy("day", "predicted_label")
                .agg(
                    count("*").alias("n_reports"),
                    F.sum("confidence").alias("confidence_sum"),
                )
            )

        return schedule.start_appending(
            deduplicate_stream(first_revisions, "report_id"),
            self._table,
            aggregate_batch,
        )

    def read(self) -> DataFrame:
        """Return the counts as (day, predicted_label, n_reports, mean_confidence)."""
        mean_confidence = col("confidence_sum") / col("n_reports")
        return (
            self._table.read()
            .withColumn("mean_confidence", mean_confidence)
            .drop("confidence_sum")
        )


class TermStatistics:
    """Updates n-gram counts incrementally, without reprocessing earlier texts."""

    def __init__(self, spark: SparkSession, output_dir: str, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._table = BatchTable(
            spark,
            output_dir,
            "n int, term string, occurrences bigint, doc_freq bigint",
            _make_sum_merger("n", "term"),
        )

    def start(self, schedule: StreamSchedule, texts: DataFrame) -> StreamingQuery:
        """Start the job on a stream with a `text` column."""

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            return ngram_counts.count_ngrams(self._tokenizer.with_tokens(batch_df))

        return schedule.start_appending(
            texts.select("text").dropna(), self._table, aggregate_batch
        )

    def read(self, min_doc_freq: int = ngram_counts.MIN_DOC_FREQ) -> DataFrame:
        """Return the n-grams that meet `min_doc_freq` as (n, term, occurrences, doc_freq, idf)."""
        counts = self._table.read()
        doc_freq = col("doc_freq")
        idf = ngram_counts.idf(
            doc_freq, ngram_counts.get_document_count(counts), min_doc_freq
        )
        return counts.where((col("n") > 0) & (doc_freq >= min_doc_freq)).withColumn(
            "idf", idf
        )


class ConfirmedAccuracy:
    """Tracks accuracy by joining predictions with ticket labels, regardless of arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "week date, n_tickets bigint, n_correct bigint"
        self._table = BatchTable(spark, output_dir, schema, _make_sum_merger("week"))

    def start(
        self, schedule: StreamSchedule, predictions: DataFrame, tickets: DataFrame
    ) -> StreamingQuery:
        """Start the job on predictions from `ScoredReports.read_stream` and a ticket stream."""
        first_revisions = predictions.where(col("revision") == 1).select(
            "report_id", week_start("received_at").alias("week"), "predicted_label"
        )
        labels = pre_aggregate_duplicates(tickets.select("report_id", "label").dropna())
        joined_df = deduplicate_stream(first_revisions, "report_id").join(
            labels, "report_id"
        )

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            is_correct = col("label") == col("predicted_label")
            return batch_df.groupBy("week").agg(
                F.sum("copies").alias("n_tickets"),
                F.sum(when(is_correct, col("copies")).otherwise(0)).alias("n_correct"),
            )

        return schedule.start_appending(joined_df, self._table, aggregate_batch)

    def read(self) -> DataFrame:
        """Return accuracy by week received as (week, n_tickets, n_correct, accuracy)."""
        return self._table.read().withColumn(
            "accuracy", col("n_correct") / col("n_tickets")
        )
