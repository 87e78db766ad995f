"""Tests for physical plan properties that only matter on large tables."""

import re

import pytest

from faultsift.queries import desk, evaluation, features, monitoring, text
from faultsift.queries.desk import SupportDeskTables


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Skip scan repartitioning to mimic large tables, which already have enough input splits."""
    monkeypatch.setattr(desk, "spread", lambda scan: scan)


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def count_shuffles(plan):
    return len(re.findall(r"\bExchange\b", plan))


def test_scoring_raw_text_uses_one_python_stage_and_reads_two_columns(
    spark, odd_desk, capsys
):
    tables = SupportDeskTables(spark, odd_desk)
    scored_df = tables.report_scorer().transform(tables.table("fault_reports"))
    plan = get_physical_plan(
        scored_df.select("report_id", "predicted_label", "probabilities"), capsys
    )
    assert (
        count_shuffles(plan),
        plan.count("ArrowEvalPython"),
        plan.count("segment("),
    ) == (0, 1, 1)
    assert "ReadSchema: struct<report_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "query",
    [features.embed_documents, evaluation.explain_predictions, text.recognize_names],
)
def test_row_wise_queries_do_not_shuffle(spark, odd_desk, capsys, query):
    assert count_shuffles(get_physical_plan(query(spark, odd_desk), capsys)) == 0


def test_text_is_segmented_once_per_lexicon(spark, odd_desk, capsys):
    assert (
        get_physical_plan(
            monitoring.lexicon_change_impact(spark, odd_desk), capsys
        ).count("segment(")
        == 2
    )


def test_confident_mistakes_scores_once_and_limits_rows_before_shuffle(
    spark, odd_desk, capsys
):
    plan = get_physical_plan(evaluation.confident_mistakes(spark, odd_desk), capsys)
    assert plan.count("apply_trees(") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "PushedFilters: [IsNotNull(text), IsNotNull(label)]" in plan
