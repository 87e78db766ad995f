from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, desc, lit, when

from faultsift.functions import draws
from faultsift.operators.boosting import (
    Booster,
    BoostingSettings,
    Run,
    TrainingSet,
    TreeClassifier,
    fit_classifier,
)
from faultsift.operators.boosting.booster import BoostingRound, build_classifier
from faultsift.operators.boosting.classifier import MODEL_BYTES_SETTING
from faultsift.operators.boosting.growth import TreeGrower
from faultsift.operators.boosting.training_set import TASK_VALUES_SETTING, find_cuts
from faultsift.operators.labels import LabelIndex
from faultsift.operators.lookup import BROADCAST_ROWS_SETTING
from faultsift.operators.partitioning import materialize
from tests import brute_force
from tests.building import collect_column

LABELS = LabelIndex(["0", "1", "2"])
EXACT_SETTINGS = BoostingSettings(rounds=2, max_depth=4, learning_rate=0.5).exact()
STOCHASTIC_SETTINGS = BoostingSettings(
    rounds=7, learning_rate=0.3, drop_rate=0.5, skip_drop=0.2
)

_rng = np.random.default_rng(6)
VALUES = (_rng.integers(-2, 4, (500, 12)) * (_rng.random((500, 12)) < 0.4)).astype(
    float
)
VALUES[:, 11] = VALUES[:, 0]
CLASSES = (VALUES[:, :3] + _rng.normal(size=(500, 3))).argmax(axis=1)


def make_examples(spark, values, classes):
    """Build a labelled DataFrame with a mix of dense and sparse feature vectors."""
    rows = [
        (
            (
                n,
                Vectors.sparse(len(row), {f: v for f, v in enumerate(row) if v}),
                str(label),
            )
            if n % 3
            else (n, Vectors.dense(row), str(label))
        )
        for n, (row, label) in enumerate(zip(values, classes))
    ]
    return materialize(spark.createDataFrame(rows, ["id", "features", "label"]))


def build_training_set(examples, settings, **options):
    return TrainingSet.build(examples, col("id"), LABELS, settings, **options)


def predict_margins(classifier, examples):
    return np.array(collect_column(classifier.transform(examples), "margins"))


def list_checkpoints(spark):
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, VALUES, CLASSES)


@pytest.fixture(scope="module")
def exact_set(examples):
    return build_training_set(examples, EXACT_SETTINGS)


@pytest.fixture(scope="module")
def random_set(examples):
    return build_training_set(examples, STOCHASTIC_SETTINGS)


@pytest.fixture(scope="module")
def random_model(random_set):
    return fit_classifier(random_set, STOCHASTIC_SETTINGS)


def test_single_round_matches_known_values(spark):
    examples = make_examples(
        spark, np.eye(3).repeat(10, axis=0), np.arange(3).repeat(10)
    )
    settings = BoostingSettings(rounds=1, max_depth=1).exact()
    prediction = (
        fit_classifier(build_training_set(examples, settings), settings)
        .transform(examples)
        .first()
    )
    assert prediction.margins == pytest.approx(
        [0.122265, -0.067315, -0.067315], abs=1e-6
    )
    assert (prediction.predicted_label, prediction.confidence) == (
        "0",
        pytest.approx(0.376703, abs=1e-6),
    )
    assert sum(prediction.probabilities) == pytest.approx(1)


def test_only_lower_cover_child_of_large_node_is_aggregated(
    spark, exact_set, configure, monkeypatch
):
    configure(TASK_VALUES_SETTING, 1)
    frontiers = []
    original_scan = TreeGrower._scan
    initial_checkpoints = list_checkpoints(spark)
    monkeypatch.setattr(
        TreeGrower,
        "_scan",
        lambda *args: frontiers.append(args[1]) or original_scan(*args),
    )
    run = Run(replace(EXACT_SETTINGS, max_depth=2, rounds=1))
    with Booster(exact_set, run) as booster:
        booster.add_round()
    trees = run.rounds[0].trees
    lower_cover_children = [
        (tree_index, 1 + tree["cover"][1:3].argmin())
        for tree_index, tree in enumerate(trees)
    ]
    assert [frontier.nodes for frontier in frontiers] == [
        [(0, 0), (1, 0), (2, 0)],
        lower_cover_children,
    ]
    assert max(map(len, trees)) == 7 and list_checkpoints(spark) <= initial_checkpoints


def test_unsampled_features_do_not_count_towards_node_size(
    spark, configure, monkeypatch
):
    settings = replace(EXACT_SETTINGS, rounds=1, feature_share=0.25)
    training_set = build_training_set(
        make_examples(spark, VALUES + 3, CLASSES), settings
    )
    configure(TASK_VALUES_SETTING, training_set.size // 2)
    scan_calls, original_scan = [], TreeGrower._scan
    monkeypatch.setattr(
        TreeGrower, "_scan", lambda *args: scan_calls.append(1) or original_scan(*args)
    )
    fit_classifier(training_set, settings)
    assert len(scan_calls) == 2


def test_max_rows_sample_is_independent_of_partitioning(examples, exact_set):
    capped_settings = replace(EXACT_SETTINGS, max_rows=123)
    lowest_draws = sorted(row.draw for row in exact_set.rows.collect())[:123]
    for df in (examples, examples.repartition(3)):
        assert (
            sorted(
                row.draw
                for row in build_training_set(df, capped_settings).rows.collect()
            )
            == lowest_draws
        )
    assert (
        build_training_set(
            examples.withColumn("id", lit(7)), capped_settings
        ).rows.count()
        == 123
    )


def test_max_rows_limits_training_but_not_evaluation(examples):
    settings = replace(
        STOCHASTIC_SETTINGS,
        max_rows=90,
        row_share=1.0,
        drop_rate=1.0,
        skip_drop=0.0,
        rounds=3,
    )
    training_set = build_training_set(examples, settings, held_out=col("id") % 3 == 0)
    runs = Run(settings, holds_out=True), Run(settings)
    with Booster(training_set, *runs) as booster:
        booster.add_round()
        booster.measure()
        while not booster.finished:
            booster.add_round()
        metrics_by_run = booster.measure()

    validation_df = examples.where(
        draws.is_sampled(col("id"), "watch", settings.watch_share)
    )
    ids = np.arange(len(CLASSES))
    is_validation = np.isin(ids, collect_column(validation_df, "id"))
    for run, run_metrics in zip(runs, metrics_by_run):
        is_held_out = (ids % 3 == 0) & run.holds_out
        margins = predict_margins(build_classifier(training_set, run), examples)
        losses = np.log(np.exp(margins).sum(axis=1)) - margins[ids, CLASSES]
        misclassified = margins.argmax(axis=1) != CLASSES
        for metrics, split_mask in zip(
            run_metrics,
            (~is_validation & ~is_held_out, is_validation & ~is_held_out, is_held_out),
        ):
            assert metrics.rows == split_mask.sum()
            if split_mask.any():
                assert metrics[1:] == pytest.approx(
                    (losses[split_mask].mean(), misclassified[split_mask].mean())
                )
        assert run.rounds[0].trees[0]["cover"][0] == pytest.approx(90 * 4 / 9)


def test_dropout_weights():
    run = Run(
        BoostingSettings(),
        rounds=[
            BoostingRound([], dropped_rounds)
            for dropped_rounds in ([], [1], [], [1, 2])
        ],
    )
    assert run.weights() == pytest.approx(
        [1 / 1.1 * 2 / 2.1, 1 / 1.1 * 2 / 2.1, 1, 1 / 2.1]
    )


def test_running_margins_match_model_after_cache_eviction(spark, examples, random_set):
    run = Run(replace(STOCHASTIC_SETTINGS, rounds=12))
    initial_checkpoints = list_checkpoints(spark)
    with Booster(random_set, run) as booster:
        while not booster.finished:
            booster.add_round()
            if len(run.rounds) % 3 == 0:
                spark.catalog.clearCache()
        (run_metrics,) = booster.measure()
        assert len(list_checkpoints(spark) - initial_checkpoints) == 1
    assert list_checkpoints(spark) <= initial_checkpoints
    assert sum(bool(dropped_rounds) for _, dropped_rounds in run.rounds) >= 3
    covers = [tree["cover"][0] for tree in run.rounds[0].trees]
    assert covers == pytest.approx([run_metrics.fitted.rows * 0.8 * 4 / 9] * 3, rel=0.1)

    margins = predict_margins(build_classifier(random_set, run), examples)
    losses = (
        np.log(np.exp(margins).sum(axis=1)) - margins[np.arange(len(CLASSES)), CLASSES]
    )
    split_metrics = run_metrics.fitted, run_metrics.watched
    assert sum(m.rows * m.loss for m in split_metrics) == pytest.approx(losses.sum())
    assert sum(m.rows * m.error for m in split_metrics) == pytest.approx(
        (margins.argmax(1) != CLASSES).sum()
    )


def test_model_is_independent_of_partitioning_and_validation_labels(
    examples, random_model
):
    is_validation = draws.is_sampled(
        col("id"), "watch", STOCHASTIC_SETTINGS.watch_share
    )
    relabelled_df = examples.withColumn(
        "label", when(is_validation, "0").otherwise(col("label"))
    )
    model = fit_classifier(
        build_training_set(
            relabelled_df.repartition(3).orderBy(desc("id")), STOCHASTIC_SETTINGS
        ),
        STOCHASTIC_SETTINGS,
    )
    np.testing.assert_allclose(
        predict_margins(model, examples), predict_margins(random_model, examples)
    )


def test_early_stopping(spark):
    settings = BoostingSettings(learning_rate=1.0, rounds=30, early_stopping_rounds=2)
    random_labels_df = make_examples(
        spark, VALUES, np.random.default_rng(0).integers(3, size=len(VALUES))
    )
    assert (
        len(
            fit_classifier(
                build_training_set(random_labels_df, settings), settings
            ).round_nos
        )
        < 10
    )


def test_saved_model_scores_in_one_pass_or_raises_if_too_large(
    spark, examples, random_model, configure, tmp_path
):
    random_model.save(str(tmp_path / "model"))
    configure(BROADCAST_ROWS_SETTING, 10)
    loaded_model = TreeClassifier.load(spark, str(tmp_path / "model"))
    initial_checkpoints = list_checkpoints(spark)
    np.testing.assert_allclose(
        predict_margins(loaded_model, examples), predict_margins(random_model, examples)
    )
    assert (
        list_checkpoints(spark) <= initial_checkpoints
        and loaded_model.parameters == random_model.parameters
    )

    configure(MODEL_BYTES_SETTING, 1000)
    with pytest.raises(ValueError, match="modelBytes"):
        TreeClassifier.load(spark, str(tmp_path / "model")).transform(examples)


def test_too_many_cuts_raises_instead_of_downsampling(examples, monkeypatch):
    monkeypatch.setattr("faultsift.operators.boosting.training_set._MAX_CUTS", 30)
    with pytest.raises(ValueError, match="max_bins = 32"):
        find_cuts(examples, max_bins=32)


def test_cuts_approximate_quantiles(spark):
    values = np.random.default_rng(2).normal(size=(4000, 1))
    cuts = find_cuts(make_examples(spark, values, [0] * 4000), max_bins=8)
    fractions_below = (values < cuts.thresholds).mean(axis=0)
    assert len(cuts) <= 9
    assert all(abs(fractions_below - i / 8).min() < 0.01 for i in range(1, 8))


def test_all_zero_features_predict_majority_class(spark):
    examples = make_examples(spark, np.zeros((30, 2)), [1] * 20 + [0] * 10)
    classifier = fit_classifier(
        build_training_set(examples, EXACT_SETTINGS), EXACT_SETTINGS
    )
    assert set(collect_column(classifier.transform(examples), "predicted_label")) == {
        "1"
    }


def test_positive_weight_is_equivalent_to_duplicating_rows(examples, exact_set):
    settings = replace(EXACT_SETTINGS, rounds=1, positive_weight=3.0)
    repeats = np.where(CLASSES == 1, 3, 1)
    _, expected = brute_force.fit_boosted_trees(
        VALUES.repeat(repeats, 0), CLASSES.repeat(repeats), 3, settings
    )
    actual = predict_margins(fit_classifier(exact_set, settings), examples)
    np.testing.assert_allclose(actual.repeat(repeats, 0), expected, atol=1e-9)


def test_training_rejects_empty_input_and_invalid_settings(examples):
    with pytest.raises(ValueError, match="no labelled row"):
        build_training_set(examples.limit(0), EXACT_SETTINGS)
    with pytest.raises(ValueError, match="row_share"):
        BoostingSettings(row_share=0)
