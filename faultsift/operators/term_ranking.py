"""Term-label association statistics. All functions require `tokens` and a non-null `label`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, row_number, try_divide

from faultsift.operators.labels import LabelIndex
from faultsift.operators.ngram_counts import MAX_N, MIN_DOC_FREQ, count_ngrams, idf
from faultsift.operators.partitioning import top_k


def _count_ngrams_by_label(df: DataFrame, max_n: int) -> tuple[DataFrame, int]:
    """Return per-label n-gram counts and the total row count.

    `label_rows` is the label's row count; `holders` is the term's document frequency in that label.
    """
    label_index = LabelIndex.fit(df)
    class_index = col("class_index")
    counts = count_ngrams(df, max_n, label_index.encode(col("label"))).where(
        col("n") > 0
    )
    return counts.select(
        label_index.decode(class_index).alias("label"),
        get(lit(label_index.sizes).cast("array<double>"), class_index).alias(
            "label_rows"
        ),
        "term",
        "occurrences",
        col("doc_freq").alias("holders"),
    ), sum(label_index.sizes)


def _filter_by_doc_freq(counts: DataFrame, min_doc_freq: int) -> DataFrame:
    """Add each term's `doc_freq` across all labels and drop terms below `min_doc_freq`."""
    doc_freq = F.sum("holders").over(Window.partitionBy("term"))
    return counts.withColumn("doc_freq", doc_freq).where(
        col("doc_freq") >= min_doc_freq
    )


def top_terms_per_label(
    df: DataFrame, k: int = 20, min_doc_freq: int = MIN_DOC_FREQ, max_n: int = MAX_N
) -> DataFrame:
    """Return each label's top `k` n-grams by mean TF-IDF, as (label, rank, term, mean_tfidf)."""
    counts, n_docs = _count_ngrams_by_label(df, max_n)
    mean = (
        col("occurrences")
        * idf(col("doc_freq"), n_docs, min_doc_freq)
        / col("label_rows")
    )
    weighted = (
        _filter_by_doc_freq(counts, min_doc_freq)
        .withColumn("mean_tfidf", mean)
        .where(mean > 0)
    )
    ranked = top_k(weighted, ["label"], [F.round("mean_tfidf", 9).desc(), "term"], k)
    return ranked.select("label", "rank", "term", "mean_tfidf")


def select_terms(
    df: DataFrame, k: int = 1000, min_doc_freq: int = MIN_DOC_FREQ, max_n: int = MAX_N
) -> DataFrame:
    """Return the top `k` n-grams by chi-square score, as (term, doc_freq, chi_square, rank).

    For a contingency table of label by term presence, Pearson's statistic reduces to a sum over
    the labels that co-occur with the term, so zero-count cells are never materialized.
    """
    counts, n_docs = _count_ngrams_by_label(df, max_n)
    label_doc_freq = col("holders")
    doc_freq = col("doc_freq")
    doc_share = doc_freq / n_docs
    chi_square = try_divide(
        col("squares") - doc_freq * doc_share, doc_share * (1 - doc_share)
    )
    scored = (
        counts.groupBy("term")
        .agg(
            F.sum(label_doc_freq).alias("doc_freq"),
            F.sum(label_doc_freq / col("label_rows") * label_doc_freq).alias("squares"),
        )
        .where(doc_freq >= min_doc_freq)
        .select("term", doc_freq, greatest(chi_square, lit(0.0)).alias("chi_square"))
    )
    order = [F.round("chi_square", 6).desc(), col("term")]
    top_terms = scored.orderBy(*order).limit(k)
    return top_terms.withColumn("rank", row_number().over(Window.orderBy(*order)))


def stop_word_candidates(df: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Return statistics for each frequent token, as (term, doc_freq, doc_share, label_skew).

    `label_skew` is the total variation distance between the label distribution of the documents
    containing the token and that of all documents: 0 for an uninformative token. It equals the
    summed excess of the over-represented labels, so labels without the token need no row.
    """
    counts, n_docs = _count_ngrams_by_label(df, max_n=1)
    excess = col("holders") / col("doc_freq") - col("label_rows") / n_docs
    return (
        _filter_by_doc_freq(counts, min_doc_freq)
        .groupBy("term", "doc_freq")
        .agg(F.sum(greatest(excess, lit(0.0))).alias("label_skew"))
        .select(
            "term",
            "doc_freq",
            (col("doc_freq") / n_docs).alias("doc_share"),
            "label_skew",
        )
    )
