from faultsift.operators.segmentation import Segmenter
from faultsift.operators.segmentation_quality import (
    compare_with_whitespace_segmentation,
)
from tests.building import lexicon, make_text_df

# Synthetic texts mapped to their (reference, predicted, correct) word counts.
EXPECTED_COUNTS = {
    "硬盘 坏道": (2, 2, 2),
    "硬 盘 坏道 卡": (4, 3, 2),
    "ssd 𠮷 固态硬盘, 硬盘坏道": (3, 4, 2),
    "ssd": (0, 0, 0),
    "": (0, 0, 0),
    None: (0, 0, 0),
}


def test_word_counts_use_one_python_worker_per_task(spark, capsys):
    segmenter = Segmenter(
        lexicon(spark, dictionary=["硬盘", "坏道", "固态硬盘"]).entries()
    )
    comparison_df = compare_with_whitespace_segmentation(
        make_text_df(spark, EXPECTED_COUNTS), segmenter
    )
    comparison_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {row.text: row[-3:] for row in comparison_df.collect()} == EXPECTED_COUNTS
