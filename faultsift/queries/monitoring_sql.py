"""DuckDB reference SQL for the monitoring queries."""

from faultsift.queries.desk_sql import (
    LATEST_REPORTS,
    REPORT_VERSIONS,
    raw_tokens_sql,
    scored_reports_sql,
    source,
)

FAULT_TRENDS = f"""{scored_reports_sql(LATEST_REPORTS)}
    SELECT product, date_trunc('week', sent_at)::DATE AS week, predicted_label,
           count(*) AS n_reports,
           n_reports / sum(n_reports) OVER (PARTITION BY product, week) AS share,
           avg(confidence) AS mean_confidence
    FROM tfidf_scored GROUP BY product, week, predicted_label"""

REPEAT_FAULTS = f"""{scored_reports_sql(LATEST_REPORTS)}
    SELECT report_id, account_id, predicted_label, row_number() OVER w AS occurrence,
           lag(report_id) OVER w AS previous_report_id,
           (epoch_us(received_at) - epoch_us(lag(received_at) OVER w)) // 1000000 AS seconds_since
    FROM tfidf_scored WHERE account_id IS NOT NULL
    WINDOW w AS (PARTITION BY account_id, predicted_label ORDER BY received_at, report_id)"""

VOCABULARY_COVERAGE = f"""{source(REPORT_VERSIONS)}, {raw_tokens_sql()},
    seen AS (
        SELECT doc, term, date_trunc('month', received_at)::DATE AS month,
               min(month) OVER (PARTITION BY term) AS first_month,
               term IN (SELECT term FROM model_terms WHERE n = 1 AND idf > 0) AS in_tfidf,
               term IN (SELECT term FROM word_vectors) AS in_vectors
        FROM docs LEFT JOIN tokens USING (doc))
    SELECT month, count(DISTINCT doc) AS n_rows, count(term) AS n_tokens,
           count(*) FILTER (in_tfidf) AS tfidf_known, count(*) FILTER (in_vectors) AS vector_known,
           n_rows - count(DISTINCT doc) FILTER (in_tfidf OR in_vectors) AS blind_rows,
           count(DISTINCT term) FILTER (month = first_month AND NOT in_tfidf AND NOT in_vectors)
               AS new_terms
    FROM seen GROUP BY month"""

_REDUCED_LEXICON_LINES = (
    "(FROM lexicon_lines WHERE lexicon NOT IN ('dictionary', 'synonym'))"
)
_LABEL_AND_TOKENS = """
    SELECT report_id, predicted_label, tokens FROM tfidf_scored JOIN token_lists USING (doc)"""

LEXICON_CHANGE_IMPACT = f"""
    SELECT a.predicted_label AS label_before, b.predicted_label AS label_after,
           count(*) AS n_reports, count(*) FILTER (a.tokens <> b.tokens) AS n_retokenized
    FROM ({scored_reports_sql(LATEST_REPORTS)} {_LABEL_AND_TOKENS}) a
    JOIN ({scored_reports_sql(LATEST_REPORTS, lines=_REDUCED_LEXICON_LINES)} {_LABEL_AND_TOKENS}) b
    USING (report_id) GROUP BY ALL"""
