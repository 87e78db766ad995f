from collections import Counter

from pyspark.sql.functions import col, explode, lit, parse_url, sequence, xxhash64

from faultsift.llm.boilerplate import remove_boilerplate, find_common_lines
from tests.llm.building import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

# Pairs of a (doc_id, text, source) input row and its expected cleaned text with min_sites=3.
CASES = [
    ((1, "menu\nown\n\n  menu \r\nend\n", "a"), "own\n\nend\n"),
    ((2, "menu", "b"), ""),
    ((2, "menu", "b"), ""),
    ((2, "Menu\n\nmenu\ntwo sites", "b"), "Menu\n\ntwo sites"),
    ((3, "two sites\n\nmenu", None), "two sites\n"),
    ((None, "two sites\n \nown", None), "two sites\n \nown"),
    ((4, None, "c"), None),
    ((5, "", "c"), ""),
    *(((n, "one site", "c"), "one site") for n in range(10, 40)),
]


def test_removes_boilerplate_lines(spark, either_join):
    df = with_conflicting_columns(
        make_documents(spark, [row for row, _ in CASES]), "n_lines_removed"
    )
    cleaned_df = remove_boilerplate(df, min_sites=3)
    rows = cleaned_df.collect()
    assert cleaned_df.columns == df.columns
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], expected) for row, expected in CASES
    )
    assert sorted(row.n_lines_removed for row in rows)[-6:] == [0, 1, 1, 1, 1, 2]
    assert_conflicting_columns_preserved(rows[0])


def test_min_sites_defaults_to_four(spark):
    rows = [(n, f"licence\nown {n}" + "\nquote" * (n < 3), f"s{n}") for n in range(4)]
    cleaned_rows = sorted(remove_boilerplate(make_documents(spark, rows)).collect())
    assert [row.text for row in cleaned_rows] == [
        *(f"own {n}\nquote" for n in range(3)),
        "own 3",
    ]


def test_keep_first_preserves_lines_in_first_document(spark):
    df = make_documents(
        spark, [(n, f"story\nby {n}", f"http://{n}.example/x") for n in (3, 1, 2)]
    )
    host = parse_url("source", lit("HOST"))
    rows = remove_boilerplate(df, site=host, min_sites=3, keep_first=True).collect()
    assert [row.text for row in sorted(rows)] == ["story\nby 1", "by 2", "by 3"]


def test_common_lines_are_exact_with_low_precision_sketches(spark):
    sites = explode(sequence(lit(1), "line")).alias("number")
    lines_df = spark.range(1, 700).select(col("id").alias("line")).select("line", sites)
    occurrences_df = lines_df.select("line", xxhash64("line", "number").alias("site"))
    rows = find_common_lines(
        occurrences_df.union(occurrences_df), 200, sketch_bits=6
    ).collect()
    assert sorted(row.line for row in rows) == list(range(200, 700))
    assert all(row.n_sites == row.line for row in rows if row.is_exact)
    assert any(row.n_sites != row.line for row in rows if not row.is_exact)


def test_handles_long_text_and_empty_input(spark):
    unique_lines = [str(n) for n in range(100_000)]
    df = make_documents(
        spark, [(0, "\nmenu\n".join(unique_lines), "a"), (1, "menu", "b")]
    )
    first_row = min(remove_boilerplate(df, min_sites=2).collect())
    assert (first_row.text, first_row.n_lines_removed) == (
        "\n".join(unique_lines),
        99_999,
    )
    assert remove_boilerplate(make_documents(spark, [])).count() == 0
