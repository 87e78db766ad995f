"""DuckDB reference SQL for the feature queries."""

from faultsift.queries.desk_sql import (
    CALLS,
    LABELLED_CALLS,
    REPORT_VERSIONS,
    SAVED_FEATURES,
    WHITESPACE_TOKENS,
    VOCABULARY,
    raw_tokens_sql,
    source,
)

_CALL_VOCABULARY = f"{source(CALLS)}, {WHITESPACE_TOKENS}, {VOCABULARY}"
_LABELLED_VOCABULARY = f"{source(LABELLED_CALLS)}, {WHITESPACE_TOKENS}, {VOCABULARY}"

# Contingency table with one row per (label, frequent term), including pairs that never co-occur.
_CONTINGENCY_CELLS = """
    label_sizes AS (SELECT label, count(*) AS label_rows FROM docs GROUP BY label),
    cells AS (
        SELECT *, coalesce(holders, 0) AS observed, (SELECT count(*) FROM docs) AS all_rows
        FROM (SELECT n, term, doc_freq, idf,
                     unnest((SELECT list(label_sizes) FROM label_sizes), recursive := true)
              FROM gram_counts WHERE doc_freq >= 10)
        LEFT JOIN (SELECT label, term, count(*) AS holders, sum(occurrences) AS occurrences
                   FROM grams JOIN docs USING (doc) GROUP BY ALL) USING (label, term))"""

NGRAM_LISTS = f"""{source(CALLS)}, {WHITESPACE_TOKENS}
    SELECT call_id, tokens,
           [w[1] || ' ' || w[2] FOR w IN list_zip(tokens, tokens[2:], true)] AS bigrams,
           [w[1] || ' ' || w[2] || ' ' || w[3]
            FOR w IN list_zip(tokens, tokens[2:], tokens[3:], true)] AS trigrams
    FROM docs JOIN token_lists USING (doc)"""

BUILD_VOCABULARY = (
    f"{_CALL_VOCABULARY} SELECT n, term, occurrences, term_index FROM vocabulary"
)

TERM_COUNTS = f"""{_CALL_VOCABULARY}
    SELECT call_id, n, term_index, term, grams.occurrences::INT AS occurrences
    FROM docs JOIN grams USING (doc) JOIN vocabulary USING (n, term)"""

IDF_WEIGHTS = f"{_CALL_VOCABULARY} SELECT n, term, doc_freq, idf FROM vocabulary"

TFIDF_FEATURES = f"""{_CALL_VOCABULARY}
    SELECT call_id, feature_index, term, grams.occurrences * idf AS value
    FROM docs JOIN grams USING (doc) JOIN vocabulary USING (n, term) WHERE idf <> 0"""

TFIDF_FIT_SAVE_APPLY = f"""
    SELECT report_id, revision, feature_index, term, occurrences * idf AS value
    FROM ({source(REPORT_VERSIONS)}, {raw_tokens_sql()}
          SELECT report_id, revision, term, occurrences FROM docs JOIN grams USING (doc))
    JOIN ({source("FROM tickets WHERE text IS NOT NULL")}, {raw_tokens_sql()}, {VOCABULARY}
          SELECT term, feature_index, idf FROM vocabulary WHERE idf <> 0) USING (term)"""

EMBED_DOCUMENTS = f"""
    {source("FROM call_transcripts")}, {WHITESPACE_TOKENS}, {SAVED_FEATURES["word2vec"]}
    SELECT call_id, len(tokens)::INT AS n_tokens, coalesce(known, 0)::INT AS n_known,
           coalesce(mean, [0::DOUBLE FOR i IN range(32)]) AS vector
    FROM docs JOIN token_lists USING (doc)
    LEFT JOIN (SELECT doc, count(*) AS known FROM tokens JOIN word_vectors USING (term)
               GROUP BY doc) USING (doc)
    LEFT JOIN (SELECT doc, list(value ORDER BY feature) AS mean FROM word2vec_features GROUP BY doc)
        USING (doc)"""

TOP_TERMS_PER_LABEL = f"""{_LABELLED_VOCABULARY}, {_CONTINGENCY_CELLS}
    SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY round(mean_tfidf, 9) DESC, term)::INT
               AS rank,
           term, mean_tfidf
    FROM (SELECT *, occurrences * idf / label_rows AS mean_tfidf FROM cells)
    WHERE mean_tfidf > 0 QUALIFY rank <= 20"""

SELECT_TERMS = f"""{_LABELLED_VOCABULARY}, {_CONTINGENCY_CELLS},
    tested AS (
        SELECT term, doc_freq,
               sum(if(expected > 0, pow(seen - expected, 2) / expected, 0)) AS chi_square
        FROM (SELECT term, doc_freq, unnest([observed, label_rows - observed]) AS seen,
                     unnest([doc_freq, all_rows - doc_freq]) * label_rows / all_rows AS expected
              FROM cells)
        GROUP BY ALL)
    SELECT *, row_number() OVER (ORDER BY round(chi_square, 6) DESC, term)::INT AS rank
    FROM tested QUALIFY rank <= 1000"""

STOP_WORD_CANDIDATES = f"""
    {source("FROM tickets WHERE text IS NOT NULL AND label IS NOT NULL")},
    {raw_tokens_sql()}, {VOCABULARY}, {_CONTINGENCY_CELLS}
    SELECT term, doc_freq, doc_freq / all_rows AS doc_share,
           sum(abs(observed / doc_freq - label_rows / all_rows)) / 2 AS label_skew
    FROM cells WHERE n = 1 GROUP BY ALL"""
