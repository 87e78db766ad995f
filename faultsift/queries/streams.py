"""Queries that run the streaming jobs by replaying the stored support desk tables.

Each table is replayed in several batches. After each batch, the job restarts from its checkpoint,
processes the available data and stops, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faultsift.operators.partitioning import get_parallelism
from faultsift.queries.desk import WORD2VEC, SupportDeskTables
from faultsift.streaming import jobs
from faultsift.streaming.arrivals import (
    TableReplayer,
    StreamSchedule,
    read_inbox_stream,
)

NUM_DELIVERIES = 3


def _replay_tables(
    tables: SupportDeskTables,
    start_query: Callable[..., StreamingQuery],
    *table_names: str,
) -> None:
    """Replay the named tables in batches, running `start_query(schedule, *streams)` after each."""
    replayers = {
        name: TableReplayer(
            tables.texts(name), f"{tables.output}/{name}", NUM_DELIVERIES
        )
        for name in table_names
    }
    streams = [
        read_inbox_stream(tables.spark, replayer.inbox, name)
        for name, replayer in replayers.items()
    ]
    schedule = StreamSchedule(
        f"{tables.output}/progress", partitions=get_parallelism(tables.spark)
    )
    for batch_index in range(NUM_DELIVERIES):
        for replayer in replayers.values():
            replayer.deliver(batch_index)
        start_query(schedule, *streams).awaitTermination()


def stream_score_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Score the report stream, appending exactly one prediction per report revision."""
    tables = SupportDeskTables(spark, folder)
    job = jobs.ScoredReports(
        spark, f"{tables.output}/predictions", tables.report_scorer()
    )
    _replay_tables(tables, job.start, "fault_reports")
    return job.read().drop("received_at")


def stream_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest prediction for each report as new reports and revisions arrive."""
    tables = SupportDeskTables(spark, folder)
    job = jobs.LatestPredictions(
        spark, f"{tables.output}/current", tables.report_scorer(WORD2VEC)
    )
    _replay_tables(tables, job.start, "fault_reports")
    return job.read()


def stream_fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily counts of predicted faults from the report stream."""
    tables = SupportDeskTables(spark, folder)
    job = jobs.FaultCounts(spark, f"{tables.output}/counts", tables.report_scorer())
    _replay_tables(tables, job.start, "fault_reports")
    return job.read()


def stream_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update n-gram counts and IDF from the call stream."""
    tables = SupportDeskTables(spark, folder)
    job = jobs.TermStatistics(spark, f"{tables.output}/counts", tables.splitter)
    _replay_tables(tables, job.start, "call_transcripts")
    return job.read()


def stream_confirmed_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Track weekly accuracy by joining the scored report stream with the ticket stream."""
    tables = SupportDeskTables(spark, folder)
    scoring_job = jobs.ScoredReports(
        spark, f"{tables.output}/predictions", tables.report_scorer()
    )
    accuracy_job = jobs.ConfirmedAccuracy(spark, f"{tables.output}/accuracy")

    def start_query(
        schedule: StreamSchedule, reports: DataFrame, tickets: DataFrame
    ) -> StreamingQuery:
        scoring_schedule = replace(
            schedule, checkpoint=f"{tables.output}/scoring_progress"
        )
        scoring_job.start(
            scoring_schedule, reports.where("revision = 1")
        ).awaitTermination()
        return accuracy_job.start(schedule, scoring_job.read_stream(), tickets)

    _replay_tables(tables, start_query, "fault_reports", "tickets")
    return accuracy_job.read()
