"""DuckDB reference SQL for the word-list queries."""

LOAD_WORD_LISTS = """
    SELECT lexicon, line AS term, count(*) AS n_lines FROM lexicon_lines
    WHERE lexicon IN ('stop', 'dictionary', 'whitelist') AND line <> '' GROUP BY ALL"""

LOAD_SYNONYMS = """
    SELECT split_part(line, ' ', 1) AS term,
           arg_max(substr(line, strpos(line, ' ') + 1), line_no) AS replacement, count(*) AS n_lines
    FROM lexicon_lines WHERE lexicon = 'synonym' AND contains(line, ' ') GROUP BY 1"""

MERGE_LEXICONS = """
    SELECT line AS term, bool_or(lexicon = 'dictionary') AS in_dictionary,
           bool_or(lexicon = 'stop') AS is_stop, any_value(tag) AS base_tag
    FROM lexicon_lines LEFT JOIN base_lexicon b ON b.term = line
    WHERE lexicon IN ('stop', 'dictionary') AND line <> '' GROUP BY line"""

AUDIT_LEXICONS = """
    WITH lines AS (
        SELECT *, lexicon = 'synonym' AND contains(line, ' ') AS is_pair,
               CASE WHEN is_pair THEN split_part(line, ' ', 1)
                    WHEN lexicon <> 'synonym' THEN line END AS term,
               if(is_pair, substr(line, strpos(line, ' ') + 1), NULL) AS replacement
        FROM lexicon_lines
        WHERE lexicon IN ('stop', 'dictionary', 'synonym', 'whitelist') AND line <> '')
    SELECT line_no, problem, lexicon, line FROM (
        SELECT *, 'no_space' AS problem FROM lines WHERE term IS NULL
        UNION ALL SELECT *, 'upper_case' FROM lines WHERE lower(term) <> term
        UNION ALL SELECT *, 'superseded' FROM lines WHERE term IS NOT NULL
            QUALIFY line_no < max(line_no) OVER (PARTITION BY lexicon, term)
        UNION ALL SELECT *, 'stopped' FROM lines
            WHERE lexicon <> 'stop' AND term IN (SELECT line FROM lines WHERE lexicon = 'stop')
        UNION ALL SELECT *, 'too_short' FROM lines WHERE is_pair AND length(term) < 2
            AND term NOT IN (SELECT line FROM lines WHERE lexicon = 'whitelist')
        UNION ALL SELECT *, 'chained' FROM lines
            WHERE replacement <> term AND replacement IN (SELECT term FROM lines WHERE is_pair))"""
