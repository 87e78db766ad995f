import random

from pyspark.sql.functions import col

from faultsift.operators.segmentation import spellings, extract_unknown_runs
from faultsift.operators.statistical_segmentation import (
    _extract_listed_terms,
    _extract_candidate_runs,
    likelihood_segmenter,
)
from tests.building import collect_column, lexicon, make_text_df


def test_terms_extracted_in_udf_match_those_derived_from_tagged_terms(spark):
    # Synthetic data: random sequences of words, surnames and unknown characters.
    rng = random.Random(0)
    parts = ["硬盘", "王", "甲", "乙", "𠮷", " ", "\n", "ssd", "3"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(300)]
    base_lexicon = lexicon(
        spark, [("硬盘", "n", 900), ("王乙", "nr", 90)], surname=["王"]
    )
    segmenter = likelihood_segmenter(base_lexicon.entries())
    df = make_text_df(spark, texts).coalesce(1)
    tagged_df = segmenter.transform(df, col("text"))
    rows = sorted(
        tagged_df.withColumn("runs", extract_unknown_runs(col("terms"))).collect()
    )
    inferred_names = [
        [t.term for t in row.terms if t.tag == "nr" and not t.listed] for row in rows
    ]

    def collect_terms(extractor):
        return collect_column(
            segmenter.pick(df, col("text"), "picked", extractor), "picked"
        )

    assert any(inferred_names) and any(row.runs for row in rows)
    assert collect_terms(spellings) == [[t.term for t in row.terms] for row in rows]
    assert collect_terms(_extract_listed_terms) == [
        [t.term for t in row.terms if t.listed] for row in rows
    ]
    expected_runs = [
        sorted(row.runs + names) for row, names in zip(rows, inferred_names)
    ]
    assert list(map(sorted, collect_terms(_extract_candidate_runs))) == expected_runs
