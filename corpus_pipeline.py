"""Pipeline that turns raw documents into the token ids of a cleaned and mixed training corpus.

Each stage takes a session, the previous stage's output, and the directory containing the tables.
All stages but the last preserve the input columns. The training order is given by the mixing
stage's output files, sorted by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from faultsift.llm.boilerplate import remove_boilerplate
from faultsift.llm.curriculum import plan_mix
from faultsift.llm.jaccard_join import JaccardJoin
from faultsift.llm.labelled import sample_labelled_documents
from faultsift.llm.queries import load, load_piece_sampler, build_rotating_schedule
from faultsift.llm.toxicity import fit_toxicity
from faultsift.llm.words import WORD
from faultsift.sources import storage
from faultsift.sources.tables import write_table


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the original row as a `row` struct, so operators cannot overwrite it."""
    return docs.select(struct("*").alias("row"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a model fit on the labels in `sf_dir`. Keep null texts."""
    documents = load(spark, sf_dir, "documents")
    labels = load(spark, sf_dir, "labels")
    model = fit_toxicity(sample_labelled_documents(documents, labels, "toxic"))
    return (
        model.transform(_select_with_row_struct(docs, "text"))
        .where(col("predicted") == 0)
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document; update `n_chars`.

    Documents that lose all their words are dropped. Those that had no words are kept unchanged.
    """
    cleaned_df = remove_boilerplate(
        _select_with_row_struct(docs, "doc_id", "text", "source"), keep_first=True
    )
    is_unchanged = col("n_lines_removed") == 0
    row = col("row")
    n_chars = length("text").cast("long")
    updated_row = row.withField("text", col("text")).withField("n_chars", n_chars)
    filtered_df = cleaned_df.where(is_unchanged | col("text").rlike(WORD))
    return filtered_df.select(
        when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents match at a Jaccard similarity of at least 0.8 over 5-word shingles. Documents without
    words never match and are kept. Duplicate rows are reduced to one.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicate()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and sort into training order.

    Null is treated as a separate source. Documents without words are dropped.
    """
    mix_plan = plan_mix(docs, build_rotating_schedule(docs))
    return mix_plan.arrange(_select_with_row_struct(docs, "doc_id", "source")).select(
        "row.*"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `source`, sampled `piece_ids`, `n_pieces` and `is_lossless`.

    `is_lossless` is true if the ids decode back to the text. Null text is treated as empty and
    yields no pieces.
    """
    sampler = load_piece_sampler(spark)
    text = coalesce("text", lit(""))
    piece_ids = col("piece_ids")
    return docs.withColumn("piece_ids", sampler.encode(text, col("doc_id"))).select(
        "doc_id",
        "source",
        "piece_ids",
        size(piece_ids).cast("long").alias("n_pieces"),
        sampler.decode(piece_ids).eqNullSafe(text).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is saved as Parquet and read back."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = storage.new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
