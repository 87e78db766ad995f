import pytest

from faultsift import cli
from faultsift.operators.boosting import BoostingSettings
from faultsift.plans import workflow
from tests.building import (
    collect_column,
    make_fault_texts,
    write_fault_word_files,
    make_text_df,
)

FAST_SETTINGS = BoostingSettings(rounds=2, learning_rate=0.5)


def test_pretrained_words_are_used_in_training_and_scoring(spark, tmp_path, caplog):
    texts_df = make_fault_texts(spark)
    word_lists = write_fault_word_files(tmp_path)
    (tmp_path / "dictionary.txt").write_text("")
    unlabelled_df = make_text_df(spark, ["硬盘坏道", "屏幕闪屏", "电池鼓包"])
    options = {
        "segmenter": "statistical",
        "candidates": [FAST_SETTINGS],
        "scored_key": ["id"],
    }
    scored_df = workflow.pretrain_train_and_score(
        spark, texts_df, texts_df, unlabelled_df, word_lists, str(tmp_path), **options
    )
    assert collect_column(scored_df, "predicted_label") == [
        "storage",
        "display",
        "power",
    ]
    assert "general dictionary" not in caplog.text


def test_command_line(spark, tmp_path, capsys, caplog):
    input_path, model_dir, output_path = (
        str(tmp_path / name) for name in ("texts", "models", "scored")
    )
    make_fault_texts(spark).withColumnRenamed("text", "body").write.parquet(input_path)
    single_candidate_args = (
        "--rounds 1 --learning-rate 0.5 --max-depth 4 --max-rows 200".split()
    )
    cli.main(
        [
            "train",
            input_path,
            model_dir,
            "--text",
            "body",
            "--classes",
            "3",
            *single_candidate_args,
        ]
    )
    assert capsys.readouterr().out == (tmp_path / "models" / "accuracy.txt").read_text()
    assert "max_rows = 200\n" in (tmp_path / "models" / "parameters.txt").read_text()
    assert "neither a general dictionary nor learned words" in caplog.text
    model_args = [
        "--feature-model",
        f"{model_dir}/features",
        "--classifier",
        f"{model_dir}/classifier",
    ]
    cli.main(
        [
            "score",
            input_path,
            output_path,
            "--text",
            "body",
            "--single-file",
            *model_args,
        ]
    )
    assert spark.read.json(output_path).count() == 303
    with pytest.raises(SystemExit, match="--whitelist"):
        cli.main(["pretrain", input_path, output_path, "--stop", "stop.txt"])
