from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from faultsift.llm.piece_sampling import PieceSampler
from faultsift.llm.queries import SCHEMAS, load_piece_sampler
from faultsift.sources.tables import from_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)

COOKIE_BANNER = "Accept our cookies"


def write_tables(spark, data_path, rows, toxic_labels):
    doc_rows = [
        (doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows
    ]
    docs = from_rows(spark, doc_rows, SCHEMAS["documents"])
    docs.write.parquet(f"{data_path}/documents.parquet")
    labels = from_rows(
        spark,
        [(doc_id, 1, toxic) for doc_id, toxic in toxic_labels.items()],
        SCHEMAS["labels"],
    )
    labels.write.parquet(f"{data_path}/labels.parquet")
    return docs


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output rows for a synthetic corpus. `blockhead` marks a toxic text."""
    data_path = str(tmp_path_factory.mktemp("pipeline"))
    rows = [
        (
            n,
            f"{COOKIE_BANNER}\n{prose(n, 60)}" + " blockhead" * (n % 5 == 4),
            f"s{n % 9}",
        )
        for n in range(90)
    ]
    rows += [(100, prose(1, 60).upper(), "s1"), (101, prose(2, 61), None), rows[3]]
    rows += [
        (102, COOKIE_BANNER, "s1"),
        (103, None, None),
        (104, "", "s2"),
        (None, prose("no id", 9), "s3"),
    ]
    docs = write_tables(spark, data_path, rows, {n: int(n % 5 == 4) for n in range(60)})
    docs = with_conflicting_columns(
        docs, "score", "predicted", "n_lines_removed", "position"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_path).write.parquet(f"{data_path}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{data_path}/{name}")
        assert name == "sentencepiece" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_targeted_documents(stages):
    clean_ids = Counter([*(n for n in range(90) if n % 5 != 4), 103, 104, None])
    assert ids(stages["toxicity"]) == clean_ids + Counter([3, 100, 101, 102])
    assert ids(stages["line_dedup"]) == clean_ids + Counter([3, 100, 101])
    assert ids(stages["near_duplicates"]) == clean_ids


def test_line_dedup_keeps_first_occurrence(stages):
    rows = [row for row in stages["line_dedup"] if row.text]
    assert [row.doc_id for row in rows if COOKIE_BANNER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_mixing_resamples_rows_without_modifying_them(stages):
    assert set(stages["mixing"]) < set(stages["near_duplicates"])
    assert max(ids(stages["mixing"]).values()) in (2, 3)
    assert_conflicting_columns_preserved(stages["mixing"][0])
    assert (stages["mixing"][0].score, stages["mixing"][0].position) == (
        "score",
        "position",
    )


def test_piece_ids_decode_to_mixed_texts(spark, stages):
    encoded_df = from_rows(
        spark, [(row.piece_ids,) for row in stages["sentencepiece"]], "ids array<int>"
    )
    texts = encoded_df.select(load_piece_sampler(spark).decode(col("ids"))).collect()
    assert Counter(text for (text,) in texts) == Counter(
        row.text for row in stages["mixing"]
    )


def test_encode_pieces_flags_lossless_round_trips(spark, monkeypatch):
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))

    def collect_lossless_flags():
        rows = corpus_pipeline.encode_pieces(spark, docs, "").collect()
        return [row.is_lossless for row in sorted(rows)]

    assert collect_lossless_flags() == [True] * len(EDGE_CASE_TEXTS)
    monkeypatch.setattr(PieceSampler, "decode", lambda self, ids: lit("one"))
    assert collect_lossless_flags() == [text == "one" for text in EDGE_CASE_TEXTS]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], {})
    result = corpus_pipeline.run(spark, str(tmp_path))
    columns = ["doc_id", "source", "piece_ids", "n_pieces", "is_lossless"]
    assert (result.columns, result.count()) == (columns, 0)
