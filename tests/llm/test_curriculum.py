from collections import Counter

import numpy as np
import pytest

from faultsift.llm import queries
from faultsift.llm.curriculum import plan_mix
from faultsift.sources.tables import from_rows
from tests.llm.building import (
    assert_conflicting_columns_preserved,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)


def make_schedule(spark, weights):
    return from_rows(spark, weights, "source string, weights array<double>")


def test_mix_order_follows_schedule(spark):
    weights = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "steady": [1.0, 3.0, 1.0],
    }
    df = make_documents(
        spark, [(n, "w " * (1 + n % 7), [*weights][n % 3]) for n in range(1500)]
    )
    mix = plan_mix(df, make_schedule(spark, weights.items()))
    order = mix.order.collect()
    assert [row.position for row in order] == sorted(row.position for row in order)

    total_tokens = sum(1 + n % 7 for n in range(1500))
    progress_grid = np.linspace(0, 1, 200_001)
    rates = {
        name: np.interp(progress_grid, [0, 0.5, 1], source_weights)
        for name, source_weights in weights.items()
    }
    cumulative_targets = {
        name: rate.cumsum() * total_tokens / sum(rates.values()).sum()
        for name, rate in rates.items()
    }
    emitted_tokens = Counter()
    for row in order:
        midpoint = emitted_tokens[row.key.source] + row.size / 2
        assert midpoint == pytest.approx(
            np.interp(row.progress, progress_grid, cumulative_targets[row.key.source]),
            abs=0.1,
        )
        assert row.position == pytest.approx(emitted_tokens.total(), abs=3 * 7)
        emitted_tokens[row.key.source] += row.size
    assert emitted_tokens == pytest.approx(
        {
            "early": total_tokens / 4,
            "late": total_tokens / 4,
            "steady": total_tokens / 2,
        },
        abs=3.5,
    )
    steady_rows = [row for row in order if row.key.source == "steady"]
    assert (
        len({row.key.id for row in steady_rows[:500]}) == 500
        and steady_rows[500].epoch == 1
    )
    assert [row.key for row in steady_rows[:20]] != [
        row.key for row in steady_rows[500:520]
    ]

    repartitioned_mix = plan_mix(
        df.repartition(5), make_schedule(spark, weights.items())
    )
    assert repartitioned_mix.order.collect() == order


def test_handles_edge_case_rows_and_exhausted_sources(spark, either_join):
    rows = [
        (1, "a b", "tiny"),
        (1, "a b", "tiny"),
        (None, "a b c d e f", None),
        (2, None, "void"),
    ]
    rows += [
        (3, "", "big"),
        (4, "a", "unlisted"),
        *((n, "a b c", "big") for n in range(10, 40)),
    ]
    weights = [
        ("tiny", [9.0, 9.0]),
        (None, [1.0, 0.0]),
        ("big", [1.0, 1.0]),
        ("void", [5.0, 5.0]),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "position")
    mix = plan_mix(df, make_schedule(spark, [*weights, ("absent", [1.0, 1.0])]))
    assert {row.source: row[1:] for row in mix.sources.collect()} == {
        "tiny": (4, 12),
        None: (6, 18),
        "big": (90, 71),
        "void": (0, 0),
        "unlisted": (1, 0),
    }
    usage = mix.usage().collect()
    assert Counter((row.id, row.taken) for row in usage if row.size != 3) == Counter(
        [(1, 6), (1, 6), (None, 18), (2, 0), (3, 0), (4, 0)]
    )
    ordered_df = mix.arrange(df)
    ordered_rows = ordered_df.collect()
    assert Counter(row.source for row in ordered_rows) == {
        "tiny": 6,
        None: 3,
        "big": 24,
    }
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert_conflicting_columns_preserved(ordered_rows[0])
    assert "rangepartitioning" in get_physical_plan(
        ordered_df
    ) and "Python" not in get_physical_plan(ordered_df)


def test_source_targets_match_iterative_water_filling(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 30, 400)
    weights = 1e-30 * rng.lognormal(0, 3, 400)
    is_capped = np.zeros(400, bool)
    for _ in sizes:
        remaining_budget = 2 * sizes.sum() - 3 * sizes[is_capped].sum()
        targets = np.where(
            is_capped, 3 * sizes, remaining_budget * weights / weights[~is_capped].sum()
        )
        is_capped |= targets > 3 * sizes
    df = make_documents(
        spark, [(n, "w " * size, f"{n:03}") for n, size in enumerate(sizes)]
    )
    schedule_df = make_schedule(
        spark,
        [(f"{n:03}", [weight, weight]) for n, weight in enumerate(weights.tolist())],
    )
    source_rows = sorted(plan_mix(df, schedule_df, share=2).sources.collect())
    assert 100 < is_capped.sum() < 400 and [
        row.target for row in source_rows
    ] == pytest.approx(targets)


def test_weight_rotation_continues_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(queries, "_SOURCES_PER_TASK", 4)
    names = ["", "Z", *"abcdefghij", "é", "\uffff", "\U00010000", None]
    df = make_documents(
        spark, [(n, "w", name) for n, name in enumerate(names[::-1] * 2)]
    )
    mean_weights = {
        row.source: np.mean(row.weights)
        for row in queries.build_rotating_schedule(df).collect()
    }
    assert mean_weights == {name: n % 3 + 1 for n, name in enumerate(names)}


def test_handles_empty_input_and_long_text(spark):
    assert (
        plan_mix(make_documents(spark, []), make_schedule(spark, [])).usage().count()
        == 0
    )
    mix = plan_mix(
        make_documents(spark, [(0, "w " * 10**6)]),
        make_schedule(spark, [(None, [1.0, 1.0])]),
        share=9,
    )
    assert [row.position for row in mix.order.collect()] == pytest.approx(
        [5e5, 15e5, 25e5], abs=1
    )


@pytest.mark.parametrize(
    "weights",
    [
        [[1.0]],
        [[1.0, -1.0]],
        [[1.0, None]],
        [None],
        [[1.0, float("nan")]],
        [[1.0, 1.0]] * 2,
    ],
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="one row per source"):
        plan_mix(
            make_documents(spark, []),
            make_schedule(spark, [("a", source_weights) for source_weights in weights]),
        )
