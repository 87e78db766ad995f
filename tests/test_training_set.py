import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.functions import array, col, expr, lit, udf
from faultsift.operators.boosting import BoostingSettings, TrainingSet, training_set
from faultsift.operators.labels import LabelIndex


@pytest.mark.parametrize("held_out", ["false", "id % 3 = 0"])
def test_features_of_unsampled_rows_are_computed_lazily(spark, held_out):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf(returnType=VectorUDT())
    def features(row_id):
        udf_calls.add(1)
        return Vectors.dense([row_id % 7])

    examples_df = spark.range(2000).withColumns(
        {"features": features("id"), "label": lit("a")}
    )
    settings = BoostingSettings(max_rows=100)
    dataset = TrainingSet.build(
        examples_df, col("id"), LabelIndex(["a"]), settings, held_out=expr(held_out)
    )
    assert udf_calls.value < 200

    all_rows = sorted(dataset.all_rows.collect(), key=lambda row: row.draw)
    eligible = [row for row in all_rows if not row.watched]
    expected = eligible[:100] + [row for row in eligible if not row.held_out][:100]
    assert len(all_rows) == 2000
    assert sorted(row.draw for row in dataset.rows.collect()) == sorted(
        {r.draw for r in expected}
    )


def test_sample_ranking_is_not_recomputed_for_find_cuts(spark, monkeypatch, capsys):
    find_cuts = training_set.find_cuts

    def explain_and_find_cuts(vectors, max_bins):
        vectors.explain()
        return find_cuts(vectors, max_bins)

    monkeypatch.setattr(training_set, "find_cuts", explain_and_find_cuts)
    features = array_to_vector(array(col("id") % 7))
    examples_df = spark.range(500).withColumns(
        {"features": features, "label": lit("a")}
    )
    settings = BoostingSettings(max_rows=100)
    dataset = TrainingSet.build(examples_df, col("id"), LabelIndex(["a"]), settings)
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Window" not in plan
    assert (dataset.rows.count(), dataset.all_rows.count()) == (100, 500)
