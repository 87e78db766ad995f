"""An incrementally updated table of the current prediction for each report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from faultsift.operators.lookup import broadcast_if_small
from faultsift.operators.monitoring import get_latest_revisions, month_start
from faultsift.operators.partitioning import materialize, spread
from faultsift.operators.scoring import Scorer
from faultsift.sources.batch_table import BatchTable

_SCHEMA = """
    report_id bigint, revision int, account_id bigint, predicted_label string, confidence double,
    first_load date, last_load date, n_writes int"""
_VERSION_COLUMNS = ("revision", "account_id", "predicted_label", "confidence")


def _get_latest_per_report(df: DataFrame) -> DataFrame:
    merged = df.groupBy("report_id").agg(
        max_by(struct(*_VERSION_COLUMNS), "revision").alias("version"),
        min_by("first_load", "revision").alias("first_load"),
        max_by("last_load", "revision").alias("last_load"),
        F.sum("n_writes").cast("int").alias("n_writes"),
    )
    return merged.select(
        "report_id", "version.*", "first_load", "last_load", "n_writes"
    )


class CurrentPredictions:
    """A table with one row per report, holding the highest revision loaded so far.

    Each load is atomic and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer):
        self._table = BatchTable(spark, path, _SCHEMA, _get_latest_per_report)
        self._scorer = scorer

    def read(self) -> DataFrame:
        """Read the table, including each row's first and last load dates and write count."""
        return self._table.read()

    def upsert(self, reports: DataFrame, load_date: date | None = None) -> None:
        """Score and store the reports that are new, or newer than their stored revision.

        Only two columns of the stored table are read, filtered to the batch's id range, and only
        rows matching the batch's reports are shuffled.
        """
        incoming = materialize(
            get_latest_revisions(
                reports.select("report_id", "revision", "account_id", "text")
            )
        )
        report_id = col("report_id")
        count, min_id, max_id = incoming.agg(
            F.count("*"), F.min(report_id), F.max(report_id)
        ).first()
        if count == 0:
            return
        stored_revisions = (
            self._table.read_unmerged()
            .where(report_id.between(min_id, max_id))
            .join(
                broadcast_if_small(incoming.select(report_id), count),
                "report_id",
                "left_semi",
            )
            .groupBy(report_id)
            .agg(F.max("revision").alias("stored"))
        )
        changed = (
            spread(incoming)
            .join(broadcast_if_small(stored_revisions, count), "report_id", "left")
            .where(col("stored").isNull() | (col("stored") < col("revision")))
        )
        loaded_on = lit(load_date).cast("date")
        self._table.append(
            self._scorer.transform(changed)
            .select(report_id, *_VERSION_COLUMNS)
            .withColumns(
                {"first_load": loaded_on, "last_load": loaded_on, "n_writes": lit(1)}
            )
        )

    def load_month(self, reports: DataFrame, month: date) -> None:
        """Upsert the reports received in `month`, given as the first day of the month."""
        next_month = (month + timedelta(days=31)).replace(day=1)
        received_at = col("received_at")
        self.upsert(
            reports.where((received_at >= month) & (received_at < next_month)), month
        )

    def load_all_months(self, reports: DataFrame) -> None:
        """Upsert all reports in monthly batches by `received_at`, oldest first."""
        months = reports.select(month_start("received_at")).distinct()
        for (month,) in sorted(months.collect()):
            self.load_month(reports, month)
