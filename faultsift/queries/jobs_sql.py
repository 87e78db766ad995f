"""DuckDB reference SQL for the scoring jobs."""

from faultsift.queries.desk_sql import (
    LATEST_REPORTS,
    scored_calls_sql,
    scored_reports_sql,
)

SCORE_REPORTS_TFIDF = f"""{scored_reports_sql("FROM fault_reports")}
    SELECT report_id, revision, text, predicted_label, probabilities FROM tfidf_scored"""

SCORE_REPORTS_WORD2VEC = f"""{scored_reports_sql("FROM fault_reports", "word2vec")}
    SELECT report_id, revision, text, predicted_label, probabilities FROM word2vec_scored"""

WRITE_PREDICTION_FILE = f"""{scored_calls_sql("FROM call_transcripts")}
    SELECT call_id, text, label, predicted_label, probabilities FROM tfidf_scored"""

MERGE_NEW_PREDICTIONS = f"""{scored_reports_sql(LATEST_REPORTS)},
    writes AS (
        SELECT report_id, date_trunc('month', received_at)::DATE AS month, max(revision) AS offered
        FROM fault_reports GROUP BY report_id, month
        QUALIFY coalesce(offered > max(offered) OVER (
            PARTITION BY report_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    SELECT report_id, revision, predicted_label, confidence, min(month) AS first_load,
           max(month) AS last_load, count(*)::INT AS n_writes
    FROM tfidf_scored JOIN writes USING (report_id) GROUP BY ALL"""
