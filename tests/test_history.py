import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from faultsift.operators.boosting import BoostingSettings, TrainingSet
from faultsift.operators.boosting.booster import Booster, Run, boosting_history
from faultsift.operators.labels import LabelIndex


def test_boosting_history_avoids_full_scan_per_round(spark, monkeypatch):
    key = col("id")
    features = array_to_vector(array(key % 6, key % 7))
    examples = spark.range(600).withColumns(
        {"features": features, "label": key % 41 % 3}
    )
    settings = BoostingSettings(rounds=3, max_rows=200, drop_rate=1.0, skip_drop=0.0)
    training_set = TrainingSet.build(
        examples, key, LabelIndex(["0", "1", "2"]), settings
    )
    expected = []
    with Booster(training_set, Run(settings)) as booster:
        while not booster.finished:
            booster.add_round()
            expected += booster.measure()

    monkeypatch.setattr(
        Booster, "measure", lambda _: pytest.fail("A round took its own pass")
    )
    history = sorted(boosting_history(training_set, settings).collect())
    assert history[-1].hidden_rounds == [1, 2]
    for row, (train_metrics, validation_metrics, _) in zip(
        history, expected, strict=True
    ):
        assert (row.n_rows, row.n_watched) == (600, validation_metrics.rows)
        assert (row.fit_error, row.watch_error) == (
            train_metrics.error,
            validation_metrics.error,
        )
        assert (row.fit_loss, row.watch_loss) == pytest.approx(
            (train_metrics.loss, validation_metrics.loss), 1e-12
        )
