import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, row_number, spark_partition_id, struct

from faultsift.functions import draws
from faultsift.operators import partitioning
from faultsift.operators.labels import LabelIndex
from faultsift.sources.tables import from_rows
from tests.building import collect_column


@pytest.fixture
def skewed(spark):
    rng = random.Random(4)
    groups = rng.choices([None, "hot", *"abcdefgh"], weights=[2, 10, *[1] * 8], k=3000)
    rows = [(n, group, rng.randint(0, 5)) for n, group in enumerate(groups)]
    return from_rows(spark, rows, "id bigint, account string, time int")


def test_sliced_row_number_and_lag_match_single_window(skewed):
    window = Window.partitionBy("account").orderBy("time", "id")
    expected = skewed.withColumns(
        {
            "place": row_number().over(window),
            "previous": lag(struct("time", "id")).over(window),
        }
    )
    actual = partitioning.add_row_number_and_lag(
        skewed, ["account"], ["time", "id"], slices=17
    )
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_staged_top_k_matches_direct_top_k(skewed, monkeypatch):
    monkeypatch.setattr(partitioning, "_ROWS_PER_RANKING", 50)
    direct = partitioning.top_k(skewed, ["account"], ["time", "id"], 20)
    staged = partitioning.top_k(
        skewed, ["account"], ["time", "id"], 20, group_size=1500
    )
    assert sorted(staged.collect()) == sorted(direct.collect())


def test_only_scans_with_few_partitions_are_repartitioned(spark, tmp_path):
    cores = partitioning.get_parallelism(spark)
    spark.range(0, 100, 1, 1).write.parquet(str(tmp_path / "narrow"))
    spark.range(0, 100 * cores, 1, cores).write.parquet(str(tmp_path / "wide"))
    narrow_df, wide_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("narrow", "wide")
    )
    assert partitioning.spread(narrow_df).rdd.getNumPartitions() == cores
    assert partitioning.spread(wide_df) is wide_df


def test_subsets_have_expected_shares_regardless_of_partitioning(spark):
    df = spark.range(20_000)
    subset = draws.subset(col("id"))
    subsets = collect_column(df.withColumn("subset", subset), "subset")
    assert (
        collect_column(df.repartition(5).withColumn("subset", subset), "subset")
        == subsets
    )
    for name, share in {
        "test": 0.2,
        "validation": 0.08,
        "watch": 0.072,
        "fit": 0.648,
    }.items():
        assert (
            abs(subsets.count(name) - 20_000 * share)
            < 4 * (20_000 * share * (1 - share)) ** 0.5
        )


@pytest.mark.parametrize("share", [0, 1, -0.5, 1.5])
def test_rejects_test_share_outside_open_unit_interval(spark, share):
    with pytest.raises(ValueError, match="test share"):
        draws.subset(col("id"), share)


def test_labels_are_indexed_by_frequency_then_raw_value(spark, caplog):
    df = from_rows(
        spark, enumerate(["z", "b ", "m", "m", "", None]), "id int, label string"
    )
    label_index = LabelIndex.fit(df)
    assert label_index.labels == ["m", "", "b ", "z"]
    assert "1 rows have a null label" in caplog.text
    indexed_df = df.withColumn("class_index", label_index.encode(col("label")))
    assert collect_column(indexed_df, "class_index") == [3, 2, 0, 0, 1, None]


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_balances_hot_and_null_keys_and_matches_plain_join(
    spark, skewed, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    lookup_df = from_rows(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "account string, n int"
    )
    joined_df = partitioning.salted_join(
        skewed, lookup_df, "account", "id", how, rows_per_salt=10
    )
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "account", how).collect()
    )
    partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()
