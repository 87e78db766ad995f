import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from faultsift.llm.queries import PIECE_MODEL, load_piece_sampler
from faultsift.sources.tables import from_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sampler(spark):
    return load_piece_sampler(spark)


@pytest.fixture(scope="module")
def stock():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


def test_text_round_trips_through_both_decoders(spark, sampler, stock):
    rng = random.Random(0)
    fragments = [*"ab  e\n\r\t▁é𠮷漢ｆ\x00́", "<s>", "<0x41>", "the", "ция"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 100,
        "a" * 20_000,
        "漢字" * 100_000,
        prose(0, 200_000),
    ]
    df = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    encoded_df = df.withColumn("ids", sampler.encode("text", "doc_id", alpha=0.1))
    assert "Exchange" not in get_physical_plan(encoded_df)
    for row in encoded_df.withColumn("back", sampler.decode("ids")).collect():
        assert row.back == row.text
        assert (
            row.ids is None if row.text is None else stock.decode(row.ids) == row.text
        )


def test_invalid_utf8_round_trips(spark, sampler):
    # Synthetic byte strings that are deliberately invalid UTF-8.
    invalid_utf8 = [b"\x80", b"a\x80\x80 \xbf b", b"\xe6\xbc", b"\xff\xfe the"]
    df = from_rows(spark, enumerate(invalid_utf8), "doc_id bigint, text binary")
    decoded_col = sampler.decode(
        sampler.encode(col("text").cast("string"), "doc_id")
    ).cast("binary")
    assert [
        row[1] for row in sorted(df.select("doc_id", decoded_col).collect())
    ] == invalid_utf8


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_segmentation_frequencies_match_brute_force_probabilities(
    spark, sampler, stock, alpha
):
    regular_pieces = sorted(
        range(259, len(stock)), key=lambda piece: -stock.get_score(piece)
    )
    normalizer = sum(1 / rank for rank in range(1, len(regular_pieces) + 1))
    piece_probs = {
        stock.id_to_piece(piece): 1 / rank / normalizer
        for rank, piece in enumerate(regular_pieces, 1)
    }

    def list_segmentations(text):
        prefixes = [
            text[:n] for n in range(1, len(text) + 1) if text[:n] in piece_probs
        ]
        return [
            (prefix, *tail)
            for prefix in prefixes
            for tail in list_segmentations(text[len(prefix) :])
        ] or [()]

    weights = {
        pieces: math.prod(piece_probs[p] for p in pieces) ** alpha
        for pieces in list_segmentations("▁then▁then")
    }
    df = spark.range(40_000).select(sampler.encode(lit("then then"), col("id"), alpha))
    observed = Counter(
        tuple(stock.id_to_piece(ids)) for ids in df.toArrow()[0].to_pylist()
    )
    assert observed.keys() <= weights.keys() and len(weights) > 100
    expected = {
        pieces: observed.total() * weight / sum(weights.values())
        for pieces, weight in weights.items()
    }
    assert all(
        abs(observed[pieces] - count) <= 5 * math.sqrt(count + 1)
        for pieces, count in expected.items()
    )


def test_sampling_is_deterministic_for_key_and_seed(spark, sampler, configure):
    text = prose(1, 40)
    docs_df = make_documents(
        spark, [(None, text), (-1, text), *((n, prose(n, 40)) for n in range(60))]
    )

    def encode_and_collect(df, **options):
        return collect_by_id(
            df.select(
                "doc_id", sampler.encode("text", "doc_id", **options).alias("ids")
            )
        )

    baseline = encode_and_collect(docs_df.coalesce(1))
    assert (
        baseline[1].ids != baseline[-1].ids
        and baseline[1] != encode_and_collect(docs_df, seed=2)[1]
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert encode_and_collect(docs_df.union(docs_df).repartition(5)) == baseline
    most_likely = encode_and_collect(docs_df, alpha=1e4)
    assert most_likely[1].ids == most_likely[-1].ids


def test_decode_handles_sentencepiece_ids_control_ids_and_empty_input(
    spark, sampler, stock
):
    id_lists = [
        stock.encode("  Hello 𠮷\n", add_bos=True, add_eos=True),
        [None],
        [],
        None,
    ]
    df = from_rows(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
    decoded_rows = sorted(df.select("doc_id", sampler.decode("ids")).collect())
    assert [row[1] for row in decoded_rows] == ["  Hello 𠮷\n", "", "", None]
    assert (
        make_documents(spark, [])
        .select(sampler.decode(sampler.encode("text", "doc_id")))
        .collect()
        == []
    )
