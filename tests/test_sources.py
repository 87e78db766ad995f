import pytest
from pyspark.sql import functions as F

from faultsift.operators.lexicon import WordListFiles
from faultsift.sources import storage
from faultsift.sources.batch_table import BatchTable
from faultsift.sources.tables import from_rows
from faultsift.sources.word_lists import read_word_lists
from tests.building import write_fault_word_files, lexicon


def test_word_lists_are_read_verbatim_and_in_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 16)
    (tmp_path / "a.txt").write_bytes('硬盘 \r\n\n \n"A",\tb\n'.encode() * 3)
    (tmp_path / "b.txt").write_bytes(b"last")
    rows = sorted(read_word_lists(spark, {"stop": str(tmp_path)}).collect())
    assert [row.line for row in rows] == ["硬盘 ", "", " ", '"A",\tb'] * 3 + ["last"]
    assert [row.line_no for row in rows] == list(range(1, 14))


def test_missing_word_list_raises_with_list_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No stop list at"):
        read_word_lists(spark, {"stop": str(tmp_path / "missing.txt")})


def test_exported_lists_round_trip_and_malformed_lines_are_logged(
    spark, tmp_path, caplog
):
    original = lexicon(spark, synonym=["a b", "", "no\tspace", "a  c d", " e"])
    loaded = WordListFiles.export(original, str(tmp_path / "lists")).load(spark)
    assert sorted(loaded.synonyms().collect()) == [("", "e", 1), ("a", " c d", 2)]
    assert caplog.messages == [
        "Synonym line 3 has no space and is ignored: 'no\\tspace'"
    ]


def test_english_stop_words_default_to_builtin_list(spark, tmp_path):
    words = {
        row.term
        for row in write_fault_word_files(tmp_path)
        .load(spark)
        .english_words()
        .collect()
    }
    assert {"the", "not", "off"} <= words


def test_failed_write_leaves_no_output(spark, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(ZeroDivisionError), storage.publishing(
        spark, path
    ) as staging_path:
        storage.write_text(spark, f"{staging_path}/half.txt", "half")
        raise ZeroDivisionError
    storage.write_text(spark, path, "whole")
    with pytest.raises(FileExistsError):
        storage.write_text(spark, path, "again")
    assert storage.read_text(spark, path) == "whole"


def test_batches_merge_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("faultsift.sources.batch_table._BATCHES_PER_SHELF", 2)
    schema = "word string, hits bigint"

    def sum_hits(df):
        return df.groupBy("word").agg(F.sum("hits").alias("hits"))

    table = BatchTable(
        spark, str(tmp_path / "table"), schema, sum_hits, snapshot_every=2
    )
    assert table.read().count() == 0
    for batch_id in range(5):
        table.append(
            from_rows(spark, [("a", 1), (f"w{batch_id % 2}", batch_id)], schema)
        )
    assert dict(table.read().collect()) == {"a": 5, "w0": 6, "w1": 4}
    assert table.read_unmerged().count() == 5
