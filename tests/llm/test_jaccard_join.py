import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from faultsift.llm import token_groups
from faultsift.llm.components import connected_components
from faultsift.llm.jaccard_join import JaccardJoin
from faultsift.operators.lookup import BROADCAST_ROWS_SETTING
from faultsift.sources.tables import from_rows
from tests.llm.building import (
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            "xyz", k=rng.randint(0, 1)
        )
    return " ".join(words)


def brute_force_jaccard_join(texts, width, threshold):
    shingles = []
    for words in (text.lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a] & shingles[b]
    )
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    edges = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }
    components = list(range(len(shingles)))
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = [
                low if component == high else component for component in components
            ]
    return shingles, edges, components


@pytest.mark.parametrize(
    ("width", "threshold", "group_members", "broadcast_rows"),
    [(4, 0.85, 256, 10**6), (2, 0.7, 8, 0), (1, 0.5, 16, 10**6)],
    ids=["whole families", "split families without broadcasts", "single words"],
)
def test_edges_and_components_match_brute_force(
    spark, configure, monkeypatch, width, threshold, group_members, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    monkeypatch.setattr(token_groups, "_GROUP_MEMBERS", group_members)
    rng = random.Random(width)
    passage = prose("passage", 40)
    texts = [
        apply_random_edits(prose("crowd", 70), rng, rng.randint(0, 14))
        for _ in range(120)
    ]
    texts += [f"{passage} {prose(n, n % 15)}" for n in range(40)]
    texts += [
        apply_random_edits(prose(n // 3, 3 + n // 3), rng, n % 3) for n in range(120)
    ]
    texts += [
        " ".join(prose("chain", 150).split()[start : start + 50])
        for start in range(0, 99, 3)
    ]
    rng.shuffle(texts)
    shingles, edges, components = brute_force_jaccard_join(texts, width, threshold)

    join = JaccardJoin(
        make_documents(spark, enumerate(texts)), width=width, threshold=threshold
    )
    sizes = list(map(len, shingles))
    canonical_ids = list(map(shingles.index, shingles))
    assert sorted(join.components().collect()) == list(
        zip(range(len(shingles)), sizes, components)
    )
    assert sorted(join.members().collect()) == list(
        zip(range(len(shingles)), sizes, canonical_ids)
    )
    assert sorted(join.links().collect()) == [
        (a, b, float(similarity))
        for (a, b), similarity in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_near_duplicate_cluster_generates_no_cross_group_candidates(spark, monkeypatch):
    recorded_counts = []
    original_candidate_pairs = token_groups._candidate_pairs

    def spy_candidate_pairs(groups, threshold):
        pairs_df = original_candidate_pairs(groups, threshold)
        recorded_counts.append((groups.count(), pairs_df.count()))
        return pairs_df

    monkeypatch.setattr(token_groups, "_candidate_pairs", spy_candidate_pairs)
    words = prose("original", 200).split()
    texts = (
        " ".join([*words[: n % 200], str(n), *words[n % 200 + 1 :]])
        for n in range(4000)
    )
    rows = JaccardJoin(make_documents(spark, enumerate(texts))).components().collect()
    assert {row.component_id for row in rows} == {0} and recorded_counts == [(16, 0)]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = prose("long", 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (3, " "),
        (None, "É b"),
        (4, "É b"),
        (5, "É\tB"),
        (6, "é b"),
    ]
    rows += [
        (7, "1 2 3 4 5 6 7 8"),
        (7, "1 2 3 4 5 6 7 8"),
        (8, "1 2 3 4 5 6 7 8 9"),
        (8, "other"),
    ]
    rows += [
        (9, "1 2 3 4 5 6 7"),
        (10, long_text),
        (11, f"{long_text} more"),
        (12, long_text[: len(long_text) // 2]),
    ]
    join = JaccardJoin(
        with_conflicting_columns(make_documents(spark, rows), "node", "first")
    )
    assert Counter(
        (row.doc_id, row.component_id) for row in join.components().collect()
    ) == Counter(
        zip(
            [doc_id for doc_id, _ in rows],
            [1, 2, 3, 3, None, 4, 4, 6, 7, 7, 7, 8, 9, 10, 10, 12],
        )
    )
    deduplicated_rows = join.deduplicate().collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, 2, 3, None, 4, 6, 7, 8, 9, 10, 12]
    )
    assert_conflicting_columns_preserved(deduplicated_rows[0])


def test_handles_empty_input(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert join.components().count() == join.deduplicate().count() == 0


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (7, 7),
        (5000, 5000),
    ]
    components = connected_components(
        from_rows(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    assert sorted(components) == [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1500), 2000]
    ]
