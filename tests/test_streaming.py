from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from faultsift.plans.current_predictions import CurrentPredictions
from faultsift.queries.desk import SupportDeskTables
from faultsift.sources.batch_table import BatchTable
from faultsift.sources.tables import from_rows
from faultsift.streaming import jobs
from faultsift.streaming.arrivals import StreamSchedule, read_inbox_stream


@pytest.fixture(scope="module")
def scorer(spark, odd_desk):
    return SupportDeskTables(spark, odd_desk).report_scorer()


def make_reports(spark, *versions):
    """Build a DataFrame of synthetic reports from (report_id, revision, month) tuples."""
    rows = [
        (report_id, revision, 7, datetime(2024, month, 5), "硬盘坏道")
        for report_id, revision, month in versions
    ]
    schema = """report_id bigint, revision int, account_id bigint, received_at timestamp_ntz,
        text string"""
    return from_rows(spark, rows, schema)


@pytest.fixture(params=["before its batch is stored", "after its batch is stored"])
def crash(request, monkeypatch):
    """Return a function that runs a stream and injects a failure into its first micro-batch."""
    original_append = BatchTable.append

    def failing_append(*args):
        if request.param.startswith("after"):
            original_append(*args)
        raise OSError("stopped for the test")

    def run_with_failure(run_stream):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "append", failing_append)
            run_stream()

    return run_with_failure


def test_rows_are_counted_exactly_once_after_crash(spark, scorer, tmp_path, crash):
    inbox = str(tmp_path / "inbox")
    schedule = StreamSchedule(str(tmp_path / "progress"))
    job = jobs.FaultCounts(spark, str(tmp_path / "counts"), scorer)

    def run_stream():
        job.start(
            schedule, read_inbox_stream(spark, inbox, "fault_reports")
        ).awaitTermination()

    make_reports(spark, (1, 1, 6), (1, 1, 6), (2, 2, 6)).write.parquet(f"{inbox}/first")
    crash(run_stream)
    make_reports(spark, (1, 1, 6), (2, 1, 1)).write.parquet(f"{inbox}/second")
    run_stream()
    counts = {row.day: row.n_reports for row in job.read().collect()}
    assert counts == {date(2024, 6, 5): 1, date(2024, 1, 5): 1}


def test_stream_join_emits_matches_exactly_once_after_crash(
    spark, scorer, tmp_path, crash
):
    scoring_job = jobs.ScoredReports(spark, f"{tmp_path}/scored", scorer)
    accuracy_job = jobs.ConfirmedAccuracy(spark, f"{tmp_path}/accuracy")

    def ingest_batch(name, versions, labels):
        make_reports(spark, *versions).write.parquet(f"{tmp_path}/reports/{name}")
        tickets_df = from_rows(spark, labels, "report_id bigint, label string")
        tickets_df.write.parquet(f"{tmp_path}/tickets/{name}")
        report_stream = read_inbox_stream(spark, f"{tmp_path}/reports", "fault_reports")
        scoring_job.start(
            StreamSchedule(f"{tmp_path}/scoring", partitions=2), report_stream
        ).awaitTermination()

    def run_stream():
        ticket_stream = read_inbox_stream(spark, f"{tmp_path}/tickets", "tickets")
        schedule = StreamSchedule(f"{tmp_path}/matching", partitions=2)
        accuracy_job.start(
            schedule, scoring_job.read_stream(), ticket_stream
        ).awaitTermination()

    labels = [
        (1, "storage"),
        (1, "storage"),
        (1, "power"),
        (2, None),
        (3, "storage"),
        (4, "power"),
    ]
    ingest_batch("first", [(1, 1, 3), (2, 1, 3)], labels)
    crash(run_stream)
    ingest_batch("second", [(1, 1, 3), (3, 1, 3), (4, 2, 3)], [(2, "power")])
    run_stream()
    assert accuracy_job.read().collect() == [(date(2024, 3, 4), 5, 3, 3 / 5)]


def test_monthly_load_is_idempotent(spark, scorer, tmp_path):
    reports_df = make_reports(
        spark, (1, 2, 1), (1, 1, 2), (2, 1, 1), (2, 1, 1), (2, 3, 2)
    )
    predictions = CurrentPredictions(spark, str(tmp_path), scorer)
    predictions.load_all_months(reports_df)
    loaded = sorted(predictions.read().collect())
    assert [
        (r.revision, r.first_load.month, r.last_load.month, r.n_writes) for r in loaded
    ] == [
        (2, 1, 1, 1),
        (3, 1, 2, 2),
    ]
    for month in (2, 1, 12):
        predictions.load_month(reports_df, date(2024, month, 1))
    assert sorted(predictions.read().collect()) == loaded
