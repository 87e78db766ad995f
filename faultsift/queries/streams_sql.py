"""DuckDB reference SQL for the final results of the streaming queries."""

from faultsift.queries.desk_sql import (
    CALLS,
    LATEST_REPORTS,
    REPORT_VERSIONS,
    WHITESPACE_TOKENS,
    VOCABULARY,
    scored_reports_sql,
    source,
)

STREAM_SCORE_REPORTS = f"""{scored_reports_sql(REPORT_VERSIONS)}
    SELECT report_id, revision, text, predicted_label, probabilities FROM tfidf_scored"""

STREAM_LATEST_PREDICTIONS = f"""{scored_reports_sql(LATEST_REPORTS, "word2vec")}
    SELECT report_id, revision, account_id, predicted_label, confidence FROM word2vec_scored"""

STREAM_FAULT_COUNTS = f"""{scored_reports_sql(REPORT_VERSIONS)}
    SELECT coalesce(sent_at, received_at)::DATE AS day, predicted_label, count(*) AS n_reports,
           avg(confidence) AS mean_confidence
    FROM tfidf_scored WHERE revision = 1 GROUP BY ALL"""

STREAM_TERM_STATISTICS = f"""{source(CALLS)}, {WHITESPACE_TOKENS}, {VOCABULARY}
    SELECT n, term, occurrences, doc_freq, idf FROM gram_counts WHERE doc_freq >= 10"""

STREAM_CONFIRMED_ACCURACY = f"""{scored_reports_sql(REPORT_VERSIONS)}
    SELECT date_trunc('week', received_at)::DATE AS week, count(*) AS n_tickets,
           count(*) FILTER (label = predicted_label) AS n_correct, n_correct / n_tickets AS accuracy
    FROM tfidf_scored JOIN tickets USING (report_id)
    WHERE revision = 1 AND label IS NOT NULL GROUP BY week"""
