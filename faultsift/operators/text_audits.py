"""Audit the effect of cleaning, segmentation and word lists on a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    substr,
    when,
)

from faultsift.functions.cleaning import CLEANING_RULES, CleaningRule, lower_text
from faultsift.functions.tokens import NUMBER
from faultsift.operators.lexicon import DICTIONARY, STOP, SYNONYM, USER_LISTS, WHITELIST
from faultsift.operators.preprocessing import Preprocessor


def _explode_sorted(df: DataFrame, items: Column, *keep_cols: str) -> DataFrame:
    """Explode an array to one row per `item`, with the `previous` item in sorted order.

    An item that differs from the previous one is its first occurrence in the source row. Counting
    these gives the number of rows containing it and avoids the shuffle of a distinct count over
    row keys.
    """
    pairs = arrays_zip("items", concat(array(lit(None)), "items"))
    return (
        df.select(*keep_cols, sort_array(items).alias("items"))
        .select(*keep_cols, inline(pairs).alias("item", "previous"))
        .where(col("item").isNotNull())
    )


def _count_rows_with_item() -> Column:
    return count_if(~col("item").eqNullSafe(col("previous")))


def cleaning_rule_hits(
    df: DataFrame, text: str = "text", rules: Sequence[CleaningRule] = CLEANING_RULES
) -> DataFrame:
    """Return per-rule statistics as (rule, rows_changed, n_matches, chars_removed, rows_emptied)."""

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    cleaned = df.select(lower_text(col(text)).alias("text"))
    rule_stats = []
    for step, rule in enumerate(rules):
        matches, before, after = (
            f"{name}_{step}" for name in ("matches", "before", "after")
        )
        cleaned = cleaned.withColumns(
            {
                matches: rule.matches(col("text")),
                before: length("text"),
                "text": rule.apply(col("text"), col("text")),
            }
        ).withColumn(after, length("text"))
        stats = struct(
            lit(rule.name).alias("rule"),
            count_if(col(matches) > 0).alias("rows_changed"),
            sum_or_zero(col(matches)).alias("n_matches"),
            sum_or_zero(col(before) - col(after)).alias("chars_removed"),
            count_if((col(before) > 0) & (col(after) == 0)).alias("rows_emptied"),
        )
        rule_stats.append(stats)
    return cleaned.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def count_quantities(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Count numbers and quantities, as (term, number, measure, occurrences, n_texts)."""
    quantities = F.filter(
        "terms", lambda term: term["tag"].isin("m", "mq") & ~term["listed"]
    )["term"]
    number = regexp_extract("term", f"^{NUMBER}", 0)
    measure = nullif(substr("term", length(number) + 1), lit(""))
    return (
        _explode_sorted(preprocessor.with_terms(df), quantities)
        .groupBy(col("item").alias("term"))
        .agg(count("*").alias("occurrences"), _count_rows_with_item().alias("n_texts"))
        .select(
            "term",
            number.alias("number"),
            measure.alias("measure"),
            "occurrences",
            "n_texts",
        )
    )


def extract_person_names(
    df: DataFrame, preprocessor: Preprocessor, *key: str
) -> DataFrame:
    """Extract person names as (*key, start, name, source); source is `lexicon` or `surname`."""
    names = F.filter("terms", lambda term: term["tag"] == "nr")
    source = when(col("name.listed"), "lexicon").otherwise("surname")
    return (
        preprocessor.with_terms(df)
        .select(*key, explode(names).alias("name"))
        .select(
            *key, "name.start", col("name.term").alias("name"), source.alias("source")
        )
    )


def token_filter_counts(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Count filter outcomes by part of speech, as (tag, outcome, occurrences, n_terms, n_texts)."""
    # Each text emits one row per term, plus a null-term row per distinct (tag, outcome) for n_texts.
    tag_outcomes = array_distinct(arrays_zip(col("terms.tag"), col("terms.outcome")))
    rows = arrays_zip(
        concat("terms.tag", "fates.tag").alias("tag"),
        concat("terms.outcome", "fates.outcome").alias("outcome"),
        col("terms.term"),
    )
    return (
        preprocessor.with_terms(df)
        .withColumn("fates", tag_outcomes)
        .select(inline(rows))
        .groupBy("tag", "outcome", "term")
        .count()
        .groupBy("tag", "outcome")
        .agg(
            F.sum(when(col("term").isNotNull(), col("count"))).alias("occurrences"),
            count("term").alias("n_terms"),
            F.sum(when(col("term").isNull(), col("count"))).alias("n_texts"),
        )
    )


def lexicon_usage(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Count how often each word-list entry is applied, as (lexicon, term, hits, n_texts)."""
    hit_predicates = {
        STOP: lambda term: (term["outcome"] == "stop_word") & (term["tag"] == "user"),
        DICTIONARY: lambda term: term["tag"] == "user",
        WHITELIST: lambda term: (length(term["stripped"]) == 1)
        & term["outcome"].isin("kept", "replaced"),
        SYNONYM: lambda term: term["outcome"] == "replaced",
    }
    hits = [
        F.filter("terms", predicate)[
            "term" if name in (STOP, DICTIONARY) else "stripped"
        ]
        for name, predicate in hit_predicates.items()
    ]
    hits_by_list = explode(map_from_arrays(lit(list(hit_predicates)), array(*hits)))
    hits_df = preprocessor.with_terms(df).select(hits_by_list.alias("lexicon", "hits"))
    usage = (
        _explode_sorted(hits_df, col("hits"), "lexicon")
        .groupBy("lexicon", col("item").alias("term"))
        .agg(count("*").alias("hits"), _count_rows_with_item().alias("n_texts"))
    )
    entries = preprocessor.lexicon.terms(*USER_LISTS).select("lexicon", "term")
    return entries.join(usage, ["lexicon", "term"], "left").fillna(0)


def dictionary_candidates(reports: DataFrame) -> DataFrame:
    """Aggregate the `runs` column from `extract_unknown_runs` into dictionary candidates.

    Also requires `account_id` and `received_at`.
    Returns (candidate, occurrences, n_reports, n_accounts, first_seen).
    """
    return (
        _explode_sorted(reports, col("runs"), "account_id", "received_at")
        .groupBy(col("item").alias("candidate"))
        .agg(
            count("*").alias("occurrences"),
            _count_rows_with_item().alias("n_reports"),
            count_distinct("account_id").alias("n_accounts"),
            F.min("received_at").cast("date").alias("first_seen"),
        )
    )
