"""DuckDB reference SQL for the text queries."""

from faultsift.queries.desk_sql import (
    LATEST_REPORTS,
    NUMBER_OR_LETTERS_PATTERN,
    PLAIN_CLEANING_RULES,
    clean_text_sql,
    raw_tokens_sql,
    source,
    terms,
)

_TICKET_TERMS = f"{source('FROM tickets')}, {terms()}"
_NOTE_TERMS = f"{source('SELECT DISTINCT note_id, text FROM repair_notes')}, {terms()}"

CLEAN_TEXT = f"SELECT ticket_id, {clean_text_sql('text')} AS cleaned FROM tickets"

_CLEANING_STEPS = ", ".join(
    f"""step_{step + 1} AS (
        SELECT '{rule}' AS rule, length(text) AS size_before,
               len(regexp_extract_all(text, '{pattern}')) AS matches,
               regexp_replace(text, '{pattern}', '', 'g') AS text FROM step_{step})"""
    for step, (rule, pattern) in enumerate(PLAIN_CLEANING_RULES.items())
)

CLEANING_RULE_HITS = f"""
    WITH step_0 AS (SELECT lower(text) AS text FROM fault_reports WHERE text IS NOT NULL),
    {_CLEANING_STEPS}
    SELECT rule, count(*) FILTER (matches > 0) AS rows_changed,
           coalesce(sum(matches), 0)::BIGINT AS n_matches,
           coalesce(sum(size_before - length(text)), 0)::BIGINT AS chars_removed,
           count(*) FILTER (size_before > 0 AND text = '') AS rows_emptied
    FROM (FROM step_1 UNION ALL FROM step_2 UNION ALL FROM step_3 UNION ALL FROM step_4)
    RIGHT JOIN (SELECT unnest({list(PLAIN_CLEANING_RULES)}) AS rule) USING (rule)
    GROUP BY rule"""

SEGMENT_TEXT = f"""{_TICKET_TERMS}
    SELECT ticket_id, coalesce(list(term ORDER BY pos) FILTER (pos > 0), []) AS terms,
           coalesce(list(tag ORDER BY pos) FILTER (pos > 0), []) AS tags
    FROM docs LEFT JOIN terms USING (doc) GROUP BY ticket_id"""

SEGMENT_WITHOUT_LEXICON = f"""
    SELECT doc_id, list_filter(regexp_extract_all({clean_text_sql("text")}, '{NUMBER_OR_LETTERS_PATTERN}'),
                               lambda token: length(token) > 1) AS tokens
    FROM documents"""

MERGE_QUANTIFIERS = f"""{_NOTE_TERMS}
    SELECT term, left(term, length(term) - coalesce(length(measure), 0)) AS number, measure,
           count(*) AS occurrences, count(DISTINCT doc) AS n_notes
    FROM terms WHERE tag IN ('m', 'mq') AND NOT listed GROUP BY ALL"""

RECOGNIZE_NAMES = f"""{_TICKET_TERMS}
    SELECT ticket_id,
           (sum(length(term)) OVER (PARTITION BY doc ORDER BY pos) - length(term) + 1)::INT
               AS start,
           term AS name, if(listed, 'lexicon', 'surname') AS source
    FROM docs JOIN terms USING (doc) QUALIFY tag = 'nr'"""

PREPROCESS_CORPUS = (
    f"{_TICKET_TERMS} SELECT ticket_id, words FROM docs JOIN words USING (doc)"
)

ATTACH_WORDS = f"""{source("FROM fault_reports")}, {terms()}
    SELECT * EXCLUDE (doc) FROM docs JOIN words USING (doc)"""

FEATURE_TOKENS = f"""{source("FROM tickets")}, {raw_tokens_sql()}
    SELECT ticket_id, tokens, (len(parts) - len(tokens))::INT AS n_english
    FROM docs JOIN token_lists USING (doc)"""

TOKEN_FILTER_COUNTS = f"""{_TICKET_TERMS}
    SELECT tag, outcome, count(*) AS occurrences, count(DISTINCT term) AS n_terms,
           count(DISTINCT doc) AS n_tickets
    FROM judged GROUP BY ALL"""

LEXICON_USAGE = f"""{_NOTE_TERMS},
    hits AS (
        SELECT doc, unnest(['stop', 'dictionary']) AS lexicon, term FROM terms WHERE tag = 'user'
        UNION ALL SELECT doc, 'whitelist', stripped FROM judged
            WHERE length(stripped) = 1 AND outcome NOT IN ('part_of_speech', 'stop_word')
        UNION ALL SELECT doc, 'synonym', stripped FROM judged WHERE outcome = 'replaced')
    SELECT lexicon, term, count(doc) AS hits, count(DISTINCT doc) AS n_notes
    FROM (SELECT lexicon, line AS term FROM entries
          WHERE lexicon IN ('stop', 'dictionary', 'whitelist')
          UNION SELECT 'synonym', stripped FROM synonyms)
    LEFT JOIN hits USING (lexicon, term) GROUP BY ALL"""

DICTIONARY_CANDIDATES = f"""{source(LATEST_REPORTS)}, {terms()},
    runs AS (
        SELECT doc, string_agg(term, '' ORDER BY pos) AS candidate
        FROM (SELECT *, count(*) FILTER (tag <> 'x') OVER (PARTITION BY doc ORDER BY pos) AS run
              FROM terms)
        WHERE tag = 'x' GROUP BY doc, run HAVING count(*) > 1)
    SELECT candidate, count(*) AS occurrences, count(DISTINCT doc) AS n_reports,
           count(DISTINCT account_id) AS n_accounts, min(received_at)::DATE AS first_seen
    FROM runs JOIN docs USING (doc) GROUP BY candidate"""
