"""Command-line interface with the `pretrain`, `train`, `score` and `run-all` subcommands."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from faultsift.operators.boosting import BoostingSettings, parameter_grid
from faultsift.operators.boosting.settings import DEFAULT_GRID_VALUES
from faultsift.operators.features import feature_mode
from faultsift.operators.lexicon import ALL_LISTS, USER_LISTS, WordListFiles
from faultsift.operators.skip_gram import SkipGramSettings
from faultsift.plans.lexicons import DICTIONARY, SEGMENTERS
from faultsift.plans.pretraining import pretrain_embeddings
from faultsift.plans.scoring import score_table
from faultsift.plans.training import TrainingPaths, train_classifier
from faultsift.plans.workflow import pretrain_train_and_score
from faultsift.session import session_builder

_TABLE_HELP = "a catalog name, or a Parquet path with a slash in it"


def _build_word_list_files(options: argparse.Namespace) -> WordListFiles | None:
    files = {name: getattr(options, name) for name in (*ALL_LISTS, "base")}
    if not any(files.values()):
        return None
    missing_flags = [f"--{name}" for name in USER_LISTS if files[name] is None]
    if missing_flags:
        raise SystemExit(
            f"With word lists, {' and '.join(missing_flags)} must be given too"
        )
    return WordListFiles(**files)


def _build_param_grid(options: argparse.Namespace) -> list[BoostingSettings]:
    base_settings = BoostingSettings(max_rows=options.max_rows)
    return parameter_grid(
        base_settings, **{name: getattr(options, name) for name in DEFAULT_GRID_VALUES}
    )


def _pretrain(spark: SparkSession, options: argparse.Namespace) -> None:
    pretrain_embeddings(
        spark,
        options.table,
        _build_word_list_files(options),
        options.vector_size,
        options.output,
        text=options.text,
        segmenter=options.segmenter,
        min_count=options.min_count,
        partitions=options.partitions,
        seed=options.seed,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    result = train_classifier(
        spark,
        options.table,
        _build_word_list_files(options),
        options.features,
        TrainingPaths.under(options.output, options.feature_model),
        test_share=options.test_share,
        class_count=options.classes,
        key=options.key,
        text=options.text,
        label=options.label,
        segmenter=options.segmenter,
        candidates=_build_param_grid(options),
        single_file=options.single_file,
    )
    print(f"Accuracy = {result.accuracy}")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    score_table(
        spark,
        options.table,
        _build_word_list_files(options),
        options.feature_model,
        options.classifier,
        options.output,
        key=options.key,
        text=options.text,
        single_file=options.single_file,
    )


def _run_all(spark: SparkSession, options: argparse.Namespace) -> None:
    pretrain_train_and_score(
        spark,
        options.unlabelled,
        options.labelled,
        options.to_score,
        _build_word_list_files(options),
        options.output,
        vector_size=options.vector_size,
        partitions=options.partitions,
        segmenter=options.segmenter,
        candidates=_build_param_grid(options),
        labelled_key=options.labelled_key,
        scored_key=options.scored_key,
    )


def _add_word_list_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "word lists", "give the first four, or none for spaced text"
    )
    for name in ALL_LISTS:
        group.add_argument(f"--{name}", metavar="FILE")
    group.add_argument(
        "--base", metavar="TABLE", help="general dictionary: term, tag, frequency"
    )


def _add_table_args(parser: argparse.ArgumentParser, predictions: bool = True) -> None:
    parser.add_argument("table", help=_TABLE_HELP)
    parser.add_argument("output", help="the folder to write")
    parser.add_argument("--text", default="text", help="the text column")
    if predictions:
        parser.add_argument(
            "--key", nargs="+", default=[], help="the columns that identify a row"
        )
        parser.add_argument(
            "--single-file", action="store_true", help="one JSON Lines file"
        )


def _add_grid_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("candidates", "every combination is tried")
    for name, values in DEFAULT_GRID_VALUES.items():
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(
            flag, nargs="+", type=type(values[0]), default=values, help=f"{values}"
        )
    group.add_argument(
        "--max-rows",
        type=int,
        default=BoostingSettings.max_rows,
        help="the most labelled rows that trees are fitted on (%(default)s)",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Call `run(spark, options)` on its result to run the subcommand."""
    parser = argparse.ArgumentParser(
        "faultsift", description="Classify texts with Spark."
    )
    parser.add_argument(
        "--hive", action="store_true", help="look tables up in the Hive metastore"
    )
    subparsers = parser.add_subparsers(required=True)

    pretrain = subparsers.add_parser(
        "pretrain", help="learn word vectors from unlabelled text"
    )
    _add_table_args(pretrain, predictions=False)
    pretrain.add_argument("--min-count", type=int, default=SkipGramSettings.min_count)
    pretrain.add_argument("--seed", type=int, default=SkipGramSettings.seed)
    pretrain.set_defaults(run=_pretrain)

    train = subparsers.add_parser("train", help="tune, save and test a classifier")
    _add_table_args(train)
    train.add_argument("--label", default="label", help="the label column")
    train.add_argument(
        "--features", type=feature_mode, default="tfidf", help="tfidf or word2vec"
    )
    train.add_argument("--feature-model", help="written for tfidf, read for word2vec")
    train.add_argument("--test-share", type=float, default=0.2)
    train.add_argument(
        "--classes", type=int, help="fail unless the table has so many labels"
    )
    train.set_defaults(run=_train)

    score = subparsers.add_parser("score", help="predict with saved models")
    _add_table_args(score)
    score.add_argument("--feature-model", required=True)
    score.add_argument("--classifier", required=True)
    score.set_defaults(run=_score)

    run_all = subparsers.add_parser(
        "run-all", help="all three jobs; run it again to go on"
    )
    for name in ("unlabelled", "labelled", "to_score"):
        run_all.add_argument(name, help=_TABLE_HELP)
    run_all.add_argument("output", help="the folder to write")
    run_all.add_argument("--labelled-key", nargs="+", default=[])
    run_all.add_argument("--scored-key", nargs="+", default=[])
    run_all.set_defaults(run=_run_all)

    for subparser in (pretrain, run_all):
        subparser.add_argument("--vector-size", type=int, default=SkipGramSettings.size)
        subparser.add_argument(
            "--partitions",
            type=int,
            default=SkipGramSettings.partitions,
            help="how many tasks train word vectors side by side (%(default)s)",
        )
    for subparser in (pretrain, train, run_all):
        subparser.add_argument(
            "--segmenter",
            choices=SEGMENTERS,
            default=DICTIONARY,
            help="statistical learns words from the texts, and needs no general dictionary",
        )
    for subparser in (train, run_all):
        _add_grid_args(subparser)
    for subparser in (pretrain, train, score, run_all):
        _add_word_list_args(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    builder = (
        session_builder().enableHiveSupport() if options.hive else session_builder()
    )
    options.run(SparkSession.getActiveSession() or builder.getOrCreate(), options)
