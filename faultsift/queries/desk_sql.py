"""Common table expressions that the queries' DuckDB statements share.

The `*_sql` modules state in plain SQL what the queries beside them return. The tests compare the
two. The statements are written to be checked by eye, not to be fast.
"""

from __future__ import annotations

_WORD_PATTERN = "[0-9_a-z]+"

# The noise patterns in their plain form, in the order in which they apply.
PLAIN_CLEANING_RULES = {
    "colon_run": "[-—0-9a-z]+:+[0-9a-z]+:?",
    "date_count": "[0-9]+[年月日天号次]",
    "url": "https?://[a-z0-9./?=_-]+",
    "email": rf"{_WORD_PATTERN}([-+.]{_WORD_PATTERN})*@{_WORD_PATTERN}([-.]{_WORD_PATTERN})*\.{_WORD_PATTERN}([-.]{_WORD_PATTERN})*",
}

NUMBER_OR_LETTERS_PATTERN = r"[0-9]+(?:\.[0-9]+)?|[^\P{L}\p{Han}]+"

REPORT_VERSIONS = """
    SELECT * FROM fault_reports
    QUALIFY row_number() OVER (PARTITION BY report_id, revision) = 1"""
LATEST_REPORTS = """
    SELECT * FROM fault_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY revision DESC) = 1"""
CALLS = "SELECT * FROM call_transcripts WHERE text IS NOT NULL"
LABELLED_CALLS = f"{CALLS} AND label IS NOT NULL"


def clean_text_sql(text: str) -> str:
    """The expression for a cleaned text."""
    expression = f"lower(coalesce({text}, ''))"
    for pattern in PLAIN_CLEANING_RULES.values():
        expression = f"regexp_replace({expression}, '{pattern}', '', 'g')"
    return expression


def source(rows: str) -> str:
    """`docs`: the given rows, each under a number `doc`."""
    return f"""WITH RECURSIVE
    docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM ({rows}))"""


def _leftmost_longest_sql(name: str, spans: str) -> str:
    """`name`: the spans that a scan from the left takes, when it always takes the longest.

    The scan surely visits every atom that lies inside no span, so it can start from all of these.
    """
    return f"""
    {name}_longest AS MATERIALIZED (
        SELECT * FROM ({spans})
        QUALIFY row_number() OVER (PARTITION BY doc, pos ORDER BY stop DESC) = 1),
    {name}_visited(doc, pos) AS (
        SELECT doc, pos FROM atoms
        ANTI JOIN (SELECT doc, unnest(range(pos + 1, stop)) AS pos FROM {name}_longest)
        USING (doc, pos)
        UNION
        SELECT doc, coalesce(stop, pos + 1) FROM {name}_visited
        JOIN atoms USING (doc, pos) LEFT JOIN {name}_longest USING (doc, pos)),
    {name} AS MATERIALIZED (FROM {name}_longest SEMI JOIN {name}_visited USING (doc, pos))"""


def _non_overlapping_spans_sql(spans: str, taken: str) -> str:
    """The spans that share no atom with a taken one."""
    return f"""
        SELECT * FROM {spans} ANTI JOIN (
            SELECT doc, pos, stop FROM (SELECT *, unnest(range(pos, stop)) AS atom FROM {spans})
            SEMI JOIN (SELECT doc, unnest(range(pos, stop)) AS atom FROM {taken}) USING (doc, atom)
        ) USING (doc, pos, stop)"""


def terms(lines: str = "lexicon_lines") -> str:
    """`terms` (doc, pos, term, tag, listed) and `judged`, which adds stripped, synonym, outcome."""
    return rf"""
    entries AS (SELECT * FROM {lines} WHERE line <> ''),
    preferred AS (
        SELECT DISTINCT line AS term FROM entries WHERE lexicon IN ('stop', 'dictionary')),
    prefixes AS MATERIALIZED (
        SELECT DISTINCT left(term, unnest(range(1, length(term) + 1))) AS term
        FROM (SELECT term FROM preferred UNION SELECT term FROM base_lexicon)),
    atoms AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_matches(atom, '^[0-9]') THEN 'm'
                       WHEN regexp_matches(atom, '^\p{{Han}}') THEN 'x'
                       WHEN regexp_matches(atom, '^\p{{L}}') THEN 'en' ELSE 'w' END AS kind
        FROM (SELECT doc, generate_subscripts(parts, 1) AS pos, unnest(parts) AS atom
              FROM (SELECT doc, regexp_extract_all({clean_text_sql("text")},
                                                   '{NUMBER_OR_LETTERS_PATTERN}|(?s:.)') AS parts
                    FROM docs))),
    spans(doc, pos, stop, term) AS (
        SELECT doc, pos, pos + 1, atom FROM atoms WHERE atom IN (FROM prefixes)
        UNION ALL
        SELECT s.doc, s.pos, stop + 1, term || atom
        FROM spans s JOIN atoms a ON a.doc = s.doc AND a.pos = stop
        WHERE term || atom IN (FROM prefixes)),
    own_spans AS (SELECT *, 'user' AS tag FROM spans SEMI JOIN preferred USING (term)),
    {_leftmost_longest_sql("own", "FROM own_spans")},
    general_spans AS (SELECT spans.*, tag FROM spans JOIN base_lexicon USING (term)),
    {_leftmost_longest_sql("general", _non_overlapping_spans_sql("general_spans", "own"))},
    matched AS (FROM own UNION ALL FROM general),
    han AS (
        SELECT doc, pos, atom, if(lead(pos) OVER w = pos + 1, lead(atom) OVER w, NULL) AS second,
               if(lead(pos, 2) OVER w = pos + 2, lead(atom, 2) OVER w, NULL) AS third
        FROM atoms WHERE kind = 'x' WINDOW w AS (PARTITION BY doc ORDER BY pos)),
    name_spans AS (
        SELECT doc, pos, pos + length(term) AS stop, term, 'nr' AS tag
        FROM (SELECT *, unnest([atom || second, atom || second || third]) AS term FROM han)
        WHERE term IS NOT NULL AND atom IN (SELECT line FROM entries WHERE lexicon = 'surname')),
    {_leftmost_longest_sql("names", _non_overlapping_spans_sql("name_spans", "matched"))},
    joined AS (SELECT *, true AS listed FROM matched UNION ALL SELECT *, false FROM names),
    pieces AS (
        SELECT doc, pos, term, tag, listed FROM joined
        UNION ALL
        SELECT doc, pos, atom, kind, false FROM atoms
        ANTI JOIN (SELECT doc, unnest(range(pos, stop)) AS pos FROM joined) USING (doc, pos)),
    measured AS (
        SELECT *, CASE WHEN tag = 'm' AND NOT listed AND lead(tag) OVER w = 'q'
                       THEN lead(term) OVER w END AS measure
        FROM pieces WINDOW w AS (PARTITION BY doc ORDER BY pos)),
    terms AS MATERIALIZED (
        SELECT doc, pos, concat(term, measure) AS term, if(measure IS NULL, tag, 'mq') AS tag,
               listed, measure
        FROM measured QUALIFY lag(measure) OVER (PARTITION BY doc ORDER BY pos) IS NULL),
    synonyms AS (
        SELECT split_part(line, ' ', 1) AS stripped,
               arg_max(substr(line, strpos(line, ' ') + 1), line_no) AS synonym
        FROM entries WHERE lexicon = 'synonym' AND contains(line, ' ') GROUP BY 1),
    judged AS (
        SELECT *, CASE
            WHEN tag IN ('w', 'ns', 'nr', 't', 'r', 'u', 'e', 'y', 'o') THEN 'part_of_speech'
            WHEN term IN (SELECT line FROM entries WHERE lexicon = 'stop') THEN 'stop_word'
            WHEN length(stripped) < 2
             AND stripped NOT IN (SELECT line FROM entries WHERE lexicon = 'whitelist')
            THEN 'too_short'
            WHEN synonym IS NOT NULL THEN 'replaced' ELSE 'kept' END AS outcome
        FROM (SELECT *, regexp_replace(term, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS stripped
              FROM terms)
        LEFT JOIN synonyms USING (stripped)),
    words AS (
        SELECT doc, coalesce(string_agg(coalesce(synonym, stripped), ' ' ORDER BY pos), '') AS words
        FROM docs LEFT JOIN (FROM judged WHERE outcome IN ('replaced', 'kept')) USING (doc)
        GROUP BY doc)"""


def _tokens(table: str, text: str) -> str:
    return rf"""
    english AS (
        SELECT coalesce(list(lower(line)), []) FROM lexicon_lines WHERE lexicon = 'english'),
    token_lists AS MATERIALIZED (
        SELECT doc, parts, list_filter(parts, lambda t: NOT list_contains(dropped, t)) AS tokens
        FROM (SELECT doc, (FROM english) AS dropped,
                     regexp_extract_all(lower(coalesce({text}, '')), '[^\t-\r ]+') AS parts
              FROM {table})),
    tokens AS MATERIALIZED (
        SELECT doc, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS term FROM token_lists),
    grams AS MATERIALIZED (
        SELECT doc, n, term, count(*) AS occurrences FROM (
            SELECT doc, unnest([1, 2, 3]) AS n,
                   unnest([a, a || ' ' || b, a || ' ' || b || ' ' || c]) AS term
            FROM (SELECT doc, term AS a, lead(term) OVER w AS b, lead(term, 2) OVER w AS c
                  FROM tokens WINDOW w AS (PARTITION BY doc ORDER BY pos)))
        WHERE term IS NOT NULL GROUP BY ALL)"""


def raw_tokens_sql(lines: str = "lexicon_lines") -> str:
    """`token_lists`, `tokens` and `grams` of raw text."""
    return f"{terms(lines)}, {_tokens('words', 'words')}"


# `token_lists`, `tokens` and `grams` of spaced text.
WHITESPACE_TOKENS = _tokens("docs", "text")

# `gram_counts` and `vocabulary`, from `grams`.
VOCABULARY = """
    gram_counts AS (
        SELECT n, term, sum(occurrences)::BIGINT AS occurrences, count(*) AS doc_freq,
               if(doc_freq < 10, 0, ln(((SELECT count(*) FROM docs) + 1) / (doc_freq + 1))) AS idf
        FROM grams GROUP BY n, term),
    vocabulary AS (
        SELECT *, (row_number() OVER (ORDER BY n, term_index) - 1)::INT AS feature_index
        FROM (SELECT *,
                     (row_number() OVER (PARTITION BY n ORDER BY occurrences DESC, term) - 1)::INT
                        AS term_index FROM gram_counts)
        WHERE term_index < 262144)"""

# `<mode>_features` (doc, feature, value) by the saved feature models, from the tokens.
SAVED_FEATURES = {
    "tfidf": """
    tfidf_features AS MATERIALIZED (
        SELECT doc, feature_index AS feature, occurrences * idf AS value
        FROM grams JOIN model_terms USING (term))""",
    "word2vec": """
    elements AS MATERIALIZED (
        SELECT term, generate_subscripts(vector, 1) - 1 AS feature, unnest(vector) AS element
        FROM word_vectors),
    word2vec_features AS MATERIALIZED (
        SELECT doc, feature, sum(occurrences * element::DOUBLE) / any_value(size) AS value
        FROM (SELECT *, sum(occurrences) OVER (PARTITION BY doc) AS size FROM grams WHERE n = 1)
        JOIN elements USING (term) GROUP BY doc, feature)""",
}


def scoring_sql(mode: str = "tfidf") -> str:
    """`<mode>_steps` through the trees, `<mode>_classes`, and the docs as `<mode>_scored`."""
    return f"""
    {SAVED_FEATURES[mode]},
    {mode}_nodes AS MATERIALIZED (
        SELECT tree_id, round_no, class_index, label AS class, weight,
               generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM model_trees WHERE model = '{mode}'),
    {mode}_steps(doc, tree_id, node, parent) AS (
        SELECT doc, unnest((SELECT list(tree_id) FROM model_trees WHERE model = '{mode}')), 0, -1
        FROM docs
        UNION ALL
        SELECT doc, tree_id, if(coalesce(value, 0) < threshold, below, above), node
        FROM {mode}_steps JOIN {mode}_nodes USING (tree_id, node)
        LEFT JOIN {mode}_features USING (doc, feature) WHERE threshold IS NOT NULL),
    {mode}_leaves AS (
        SELECT doc, round_no, class_index, class, weight * score AS score
        FROM {mode}_steps JOIN {mode}_nodes USING (tree_id, node) WHERE threshold IS NULL),
    {mode}_classes AS (
        SELECT doc, class_index, class, sum(score) AS margin,
               exp(margin) / sum(exp(margin)) OVER (PARTITION BY doc) AS probability
        FROM {mode}_leaves GROUP BY doc, class_index, class),
    {mode}_scored AS (
        SELECT * FROM docs JOIN (
            SELECT doc, first(class ORDER BY margin DESC, class_index) AS predicted_label,
                   list(probability ORDER BY class_index) AS probabilities,
                   max(probability) AS confidence
            FROM {mode}_classes GROUP BY doc) USING (doc))"""


def scored_calls_sql(rows: str = LABELLED_CALLS, mode: str = "tfidf") -> str:
    """Everything from spaced text to `<mode>_scored`."""
    return f"{source(rows)}, {WHITESPACE_TOKENS}, {scoring_sql(mode)}"


def scored_reports_sql(
    rows: str, mode: str = "tfidf", lines: str = "lexicon_lines"
) -> str:
    """Everything from raw text to `<mode>_scored`."""
    return f"{source(rows)}, {raw_tokens_sql(lines)}, {scoring_sql(mode)}"
