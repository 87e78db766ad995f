"""Query tests on a tiny synthetic support desk dataset, with hand-computed expected results."""

from datetime import date, datetime
from math import log

import pytest

from faultsift.queries import evaluation, features, monitoring, text, word_lists
from faultsift.sources.tables import SCHEMAS, from_rows

LEXICON_LINES = [
    ("stop", "的"),
    ("dictionary", "硬盘"),
    ("dictionary", "SSD"),
    ("dictionary", "的"),
    ("dictionary", "硬盘"),
    ("synonym", "硬盘 disk"),
    ("synonym", "hdd 硬盘"),
    ("synonym", "热 hot"),
    ("synonym", "broken"),
    ("whitelist", "卡"),
]


def split(feature, below, above, score):
    return {
        "feature": feature,
        "threshold": 0.5,
        "below": below,
        "above": above,
        "score": score,
    }


# The odds for storage are 3 with `disk`, 19 with `disk` and `dead`, and 1 otherwise. The odds for
# cooling are 7 with `fan` and 1 otherwise. The five scored calls therefore have storage
# probabilities of 0.75, 0.75, 0.95, 0.125 and 0.125.
STORAGE_TREE = [split(0, 1, 2, 0.1), {"score": 0.0}, split(1, 3, 4, 2.0)]
STORAGE_TREE += [{"score": log(3)}, {"score": log(19)}]
COOLING_TREE = [split(2, 1, 2, 1.0), {"score": 0.0}, {"score": 2 * log(7)}]
CALLS = [
    ("Disk", "storage"),
    ("disk", "cooling"),
    ("disk dead", "storage"),
    ("fan", "cooling"),
]
CALLS += [("fan dead", "power"), (None, "storage")]

TICKETS = [("both disk disk", "a")] * 10 + [("both rare", "b")] * 5 + [("", "b")] * 5
TICKETS += [("both", None), (None, "a")]
REPORTS = [
    (1, 1, "硬盘 fan new"),
    (1, 1, "硬盘 fan new"),
    (2, 1, None),
    (3, 2, "new rare rare"),
]

TABLES = {
    "lexicon_lines": [(line_no, *line) for line_no, line in enumerate(LEXICON_LINES)],
    "base_lexicon": [],
    "word_vectors": [("fan", [1.0])],
    "model_terms": [
        (n, 1, t, float(n < 3)) for n, t in enumerate(["disk", "dead", "fan", "rare"])
    ],
    "model_trees": [
        (0, "tfidf", 1, 0, "storage", 1.0, STORAGE_TREE),
        (1, "tfidf", 1, 1, "cooling", 0.5, COOLING_TREE),
    ],
    "call_transcripts": [(n, None, None, None, *call) for n, call in enumerate(CALLS)],
    "tickets": [
        (n, None, None, None, None, *row, None) for n, row in enumerate(TICKETS)
    ],
    "repair_notes": [(1, None, "硬盘的硬盘卡")] * 2
    + [(2, None, "热的hdd"), (3, None, None)],
    "fault_reports": [
        (
            report_id,
            1,
            None,
            None,
            None,
            datetime(2024, month, 9),
            report_text,
            None,
            None,
        )
        for report_id, month, report_text in REPORTS
    ],
}

PROBLEMS = [(1, "superseded"), (2, "upper_case"), (3, "stopped"), (6, "chained")]
PROBLEMS += [(7, "too_short"), (8, "no_space")]
EXPECTED_ROWS_BY_QUERY = {
    evaluation.class_auc: [("cooling", 2, 3, 4 / 6), ("storage", 2, 3, 5.5 / 6)],
    evaluation.class_metrics: [
        ("cooling", 2, 2, 1, 0.5, 0.5, 0.5),
        ("power", 1, 0, 0, 0, 0, 0),
        ("storage", 2, 3, 2, 2 / 3, 1, 0.8),
    ],
    evaluation.confidence_bands: [
        (7, 2, 0.75, 0.5, 1, 3 / 5),
        (8, 2, 0.875, 0.5, 3 / 5, 2 / 3),
        (9, 1, 0.95, 1, 1 / 5, 1),
    ],
    evaluation.explain_predictions: [
        (0, 1, "storage", "disk", True, 1.9),
        (1, 1, "storage", "disk", True, 1.9),
        (2, 1, "storage", "disk", True, 1.9),
        (2, 2, "storage", "dead", True, log(19) - 2),
        (3, 1, "cooling", "fan", True, log(7) - 0.5),
        (4, 1, "cooling", "fan", True, log(7) - 0.5),
    ],
    evaluation.feature_importance: [
        ("cooling", 2, "fan", 1, 5, 2),
        ("storage", 0, "disk", 1, 5, 3),
        ("storage", 1, "dead", 1, 3, 1),
    ],
    features.stop_word_candidates: [("both", 15, 0.75, 1 / 6), ("disk", 10, 0.5, 0.5)],
    word_lists.audit_lexicons: [
        (line_no, problem, *LEXICON_LINES[line_no]) for line_no, problem in PROBLEMS
    ],
    text.lexicon_usage: [
        ("dictionary", "SSD", 0, 0),
        ("dictionary", "的", 2, 2),
        ("dictionary", "硬盘", 2, 1),
        ("stop", "的", 2, 2),
        ("synonym", "hdd", 1, 1),
        ("synonym", "热", 0, 0),
        ("synonym", "硬盘", 2, 1),
        ("whitelist", "卡", 1, 1),
    ],
    monitoring.vocabulary_coverage: [
        (date(2024, 1, 1), 2, 3, 2, 1, 1, 1),
        (date(2024, 2, 1), 1, 3, 0, 0, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_desk(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        from_rows(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "query", EXPECTED_ROWS_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_returns_expected_rows(spark, tiny_desk, query):
    rows = sorted(map(tuple, query(spark, tiny_desk).collect()))
    assert rows == [pytest.approx(row) for row in EXPECTED_ROWS_BY_QUERY[query]]
