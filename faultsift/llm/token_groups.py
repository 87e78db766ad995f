"""An exact similarity self-join of token sets using a token-group matrix.

The index follows Li et al., "LES3: Learning-based Exact Set Similarity Search", 2021. Similar sets
are grouped, and the matrix records the tokens in each group's union. A set's overlap with a union
is an upper bound on its overlap with every member, so a group is verified only against the sets
whose bound reaches the threshold. Grouping quality affects performance, never correctness.

- Sets are clustered into families by a vote of their smallest tokens for a leader. Families are
  split into groups of bounded size, and each group is both a matrix row and a batch of queries.
- Prefix filtering: a set that shares none of its rarest tokens with a group cannot reach the bound.
  Only those tokens are joined on, so a passage common to many sets generates no candidate pairs.
- Members of a large family that link to its leader are already connected. When only connected
  components are needed they are not compared pairwise, so huge near-duplicate clusters stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from faultsift.llm.frames import look_up
from faultsift.llm.words import distinct, find_in_sorted
from faultsift.operators import arrays
from faultsift.operators.partitioning import materialize, salted_join

_NUM_VOTING_TOKENS = 8
# Approximate limits on members and tokens per group. A single large set may exceed the token limit.
_GROUP_MEMBERS, _GROUP_TOKENS = 256, 1 << 19
_TOKENS_PER_MATMUL = 8192
_PAIRS_PER_SALT = 64
_LINKS_SCHEMA = "a long, b long, shared long, united long"


@dataclass(frozen=True)
class _SetGroup:
    """A group of sets: node IDs, set sizes, sorted token union and a token-by-member bitmap."""

    nodes: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def at(cls, rows: pa.Table | pa.RecordBatch, row_idx: int) -> _SetGroup:
        nodes, sizes, union = (
            rows[c][row_idx].values.to_numpy() for c in ("nodes", "sizes", "union")
        )
        bits = np.frombuffer(rows["bits"][row_idx].as_buffer(), np.uint8)
        return cls(nodes, sizes, union, bits.reshape(len(union), -1))

    def holders(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the 0/1 token-by-member matrix for the given indices into `union`, in chunks."""
        for start in range(0, len(tokens), _TOKENS_PER_MATMUL):
            rows = self.bits[tokens[start : start + _TOKENS_PER_MATMUL]]
            yield np.unpackbits(rows, axis=1, count=len(self.nodes), bitorder="little")


def _pack_group(members: pa.Table) -> pa.Table:
    offsets, tokens = arrays.unpack_lists(members["tokens"])
    union = distinct(tokens.to_numpy())
    token_idx = union.searchsorted(tokens.to_numpy())
    bits = np.zeros((len(union), -(-len(members) // 8)), np.uint8)
    for member, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        bits[token_idx[start:stop], member // 8] |= 1 << member % 8
    return pa.table(
        {
            "family": members["family"][:1],
            "connected": members["connected"][:1],
            "nodes": [members["node"].to_numpy()],
            "sizes": [np.diff(offsets)],
            "union": [union],
            "bits": [bits.tobytes()],
        }
    )


def _select_prefix_tokens(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select each group's tokens that are in a member's prefix and also occur in another group.

    With tokens ordered by ascending group frequency, two linked sets share one of the first
    size - ceil(threshold * size) + 1 tokens of each.
    """
    for batch in batches:
        prefix_tokens = []
        for row_idx in range(len(batch)):
            group = _SetGroup.at(batch, row_idx)
            shared_tokens, counts = (
                field.to_numpy() for field in batch["shared"][row_idx].values.flatten()
            )
            group_freq = np.ones(len(group.union), np.int64)
            group_freq[group.union.searchsorted(shared_tokens)] = counts
            order = np.argsort(group_freq, kind="stable")
            bits = group.bits[order]
            in_prefix = np.zeros(len(order), bool)
            for member, size in enumerate(group.sizes.tolist()):
                token_ranks = np.flatnonzero(bits[:, member // 8] & 1 << member % 8)
                in_prefix[order[token_ranks[: int(size * (1 - threshold)) + 1]]] = True
            prefix_tokens.append(group.union[in_prefix & (group_freq > 1)])
        tokens = pa.array(prefix_tokens, pa.list_(pa.int64()))
        yield batch.select(["group", "family", "connected"]).append_column(
            "tokens", tokens
        )


def _build_spanning_forest(links: np.ndarray) -> np.ndarray:
    """Return a minimal subset of the links with the same connected components."""
    endpoints = np.unique(links[:, :2], return_inverse=True)[1].reshape(-1, 2)
    components = np.arange(2 * len(links))
    forest_idx = []
    for link_idx, (a, b) in enumerate(endpoints.tolist()):
        if components[a] != components[b]:
            components[components == components[a]] = components[b]
            forest_idx.append(link_idx)
    return links[forest_idx]


def _find_group_links(
    queries: _SetGroup, group: _SetGroup, threshold: Fraction, all_links: bool
) -> np.ndarray:
    """Prune queries by an upper bound on their overlap with the group, then verify the rest."""
    numerator, denominator = threshold.as_integer_ratio()
    idx_in_group = find_in_sorted(group.union, queries.union)
    common_idx = np.flatnonzero(idx_in_group >= 0)
    max_overlaps = sum(
        chunk.sum(axis=0, dtype=np.int64) for chunk in queries.holders(common_idx)
    )
    min_union_sizes = queries.sizes + np.maximum(group.sizes.min() - max_overlaps, 0)
    candidates = np.flatnonzero(
        max_overlaps * denominator >= min_union_sizes * numerator
    )
    if not len(candidates):
        return np.empty((0, 4), np.int64)

    overlaps = np.zeros((len(candidates), len(group.nodes)), np.int64)
    for query_bits, group_bits in zip(
        queries.holders(common_idx), group.holders(idx_in_group[common_idx])
    ):
        overlaps += (
            query_bits[:, candidates].T.astype("f4") @ group_bits.astype("f4")
        ).astype(np.int64)
    union_sizes = queries.sizes[candidates, None] + group.sizes - overlaps
    rows, members = np.nonzero(overlaps * denominator >= union_sizes * numerator)
    endpoints = queries.nodes[candidates[rows]], group.nodes[members]
    links = np.column_stack(
        [*endpoints, overlaps[rows, members], union_sizes[rows, members]]
    )
    if queries is group:
        links = links[endpoints[0] < endpoints[1]]
    return links if all_links or len(links) < 3 else _build_spanning_forest(links)


def _links_to_batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(links.T.copy()), names=["a", "b", "shared", "united"])


def _assign_families(sets_df: DataFrame, n_sets: int) -> DataFrame:
    """Assign each `node` a `family`: the most frequent leader among its smallest tokens.

    A token's leader is the set with the lowest `oddity` that contains it. In a near-duplicate
    cluster that is the original, and a copy would have to lose most of its smallest tokens to be
    assigned elsewhere.
    """
    voting_tokens_df = sets_df.select(
        "node",
        "oddity",
        F.size("tokens").alias("size"),
        explode_outer(F.slice("tokens", 1, _NUM_VOTING_TOKENS)).alias("token"),
    )
    leader_node = F.min(struct("oddity", -col("size"), "node"))["node"]
    leaders_df = voting_tokens_df.groupBy("token").agg(leader_node.alias("leader"))
    votes_df = look_up(
        voting_tokens_df,
        leaders_df,
        "token",
        spread_by="node",
        size=n_sets * _NUM_VOTING_TOKENS,
    )
    return votes_df.groupBy("node", "size").agg(
        mode("leader", deterministic=True).alias("family")
    )


def _cut(members_df: DataFrame, block_key: Column, n_sets: int) -> DataFrame:
    """Hash-partition each block's members into `parts` groups of bounded size, indexed by `part`."""
    members_df = members_df.withColumn("circle", block_key)
    weight = greatest("size", lit(_GROUP_TOKENS // _GROUP_MEMBERS))
    part_counts_df = members_df.groupBy("circle").agg(
        ceil(F.sum(weight) / _GROUP_TOKENS).alias("parts")
    )
    members_df = look_up(
        members_df, part_counts_df, "circle", spread_by="node", size=n_sets
    )
    return members_df.withColumn("part", pmod(xxhash64("node"), "parts")).drop("circle")


def _find_nodes_linked_to_leader(
    sets_df: DataFrame, assignments_df: DataFrame, threshold: Fraction, n_sets: int
) -> DataFrame:
    """Return the nodes in multi-group families that link to their family's leader."""
    tokens_df = sets_df.select("node", "tokens")
    large_families_df = assignments_df.where(col("parts") > 1)
    parts_df = large_families_df.select(col("family").alias("node"), "part").distinct()
    leaders_df = look_up(tokens_df, parts_df, "node", size=n_sets).toDF(
        "family", "leading", "part"
    )
    members_df = look_up(tokens_df, large_families_df, "node", size=n_sets).join(
        leaders_df, ["family", "part"]
    )
    overlap = F.size(array_intersect("tokens", "leading")).cast("long")
    total_size = col("size").cast("long") + F.size("leading")
    numerator, denominator = threshold.as_integer_ratio()
    linked_df = members_df.where(
        overlap * (denominator + numerator) >= total_size * numerator
    )
    return linked_df.select("node", lit(True).alias("connected"))


def _build_groups(
    sets_df: DataFrame, threshold: Fraction, all_links: bool
) -> DataFrame:
    """Materialize the groups. `connected` groups of one `family` need no mutual comparison."""
    n_sets = sets_df.count()
    assignments_df = materialize(
        _cut(materialize(_assign_families(sets_df, n_sets)), col("family"), n_sets)
    )
    if all_links or assignments_df.where(col("parts") > 1).isEmpty():
        assignments_df = assignments_df.withColumn("connected", lit(False))
    else:
        flagged_df = assignments_df.drop("parts", "part").join(
            _find_nodes_linked_to_leader(sets_df, assignments_df, threshold, n_sets),
            "node",
            "left",
        )
        flagged_df = materialize(flagged_df.fillna({"connected": False}))
        assignments_df = _cut(flagged_df, struct("family", "connected"), n_sets)
    packed_df = (
        look_up(sets_df.select("node", "tokens"), assignments_df, "node", size=n_sets)
        .groupBy("family", "connected", "part")
        .applyInArrow(
            _pack_group,
            "family long, connected boolean, nodes array<long>, sizes array<long>, "
            "union array<long>, bits binary",
        )
    )
    return materialize(packed_df.withColumn("group", monotonically_increasing_id()))


def _candidate_pairs(groups_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `pair` of distinct groups whose members may link."""
    group_tokens_df = groups_df.select("group", explode("union").alias("token"))
    token_counts_df = materialize(
        group_tokens_df.groupBy("token").count().where(col("count") > 1)
    )
    shared_tokens_df = (
        look_up(group_tokens_df, token_counts_df, "token", spread_by="group")
        .groupBy("group")
        .agg(collect_list(struct("token", "count")).alias("shared"))
    )
    prefixes_df = groups_df.join(shared_tokens_df, "group").mapInArrow(
        partial(_select_prefix_tokens, threshold),
        "group long, family long, connected boolean, tokens array<long>",
    )
    # A family's connected groups share a block key (`circle`); every other group has its own. Join
    # on blocks before expanding to groups, so that pairs within a block are never generated.
    block_key = when(col("connected"), -1 - col("family")).otherwise(col("group"))
    probes_df = materialize(
        prefixes_df.select(
            explode("tokens").alias("token"), block_key.alias("circle"), "group"
        )
    )
    postings_df = probes_df.select(struct("token", "circle"), "group").toDF(
        "entry", "other"
    )
    token_blocks_df = postings_df.select("entry.token", "entry").distinct()
    block_matches_df = salted_join(
        probes_df, token_blocks_df, "token", "group", rows_per_salt=_PAIRS_PER_SALT
    )
    block_matches_df = materialize(
        block_matches_df.where(col("circle") < col("entry.circle"))
    )
    pairs_df = salted_join(
        block_matches_df, postings_df, "entry", "group", rows_per_salt=_PAIRS_PER_SALT
    )
    return (
        pairs_df.select("group", "other")
        .distinct()
        .select(array("group", "other").alias("pair"))
    )


def find_similar_sets(
    sets_df: DataFrame, threshold: Fraction, all_links: bool
) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least the threshold.

    Args:
        sets_df: A materialized DataFrame with a unique non-negative `node`, its `tokens` (a sorted,
            non-empty array of distinct hashes) and its `oddity`, which is lowest for good leaders.
        all_links: If True, return every link once. Otherwise, return only enough links to preserve
            the connected components.

    Returns:
        Linked nodes `a` and `b`. With `all_links`, `shared` and `united` are the sizes of their
        intersection and union.
    """
    find_links = partial(_find_group_links, threshold=threshold, all_links=all_links)

    def link_within_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 32):
                chunk = (
                    _SetGroup.at(batch, row_idx)
                    for row_idx in range(start, min(start + 32, len(batch)))
                )
                yield _links_to_batch(
                    np.concatenate([find_links(group, group) for group in chunk])
                )

    def link_between_groups(pair: pa.Table) -> pa.Table:
        return pa.table(
            _links_to_batch(find_links(_SetGroup.at(pair, 0), _SetGroup.at(pair, 1)))
        )

    groups_df = _build_groups(sets_df, threshold, all_links)
    exploded_pairs_df = materialize(
        _candidate_pairs(groups_df, threshold).withColumn("group", explode("pair"))
    )
    paired_groups_df = salted_join(
        exploded_pairs_df, groups_df, "group", "pair", rows_per_salt=_PAIRS_PER_SALT
    )
    unconnected_df = groups_df.where(~col("connected") & (F.size("nodes") > 1))
    verified_links_df = unconnected_df.mapInArrow(
        link_within_groups, _LINKS_SCHEMA
    ).union(
        paired_groups_df.groupBy("pair").applyInArrow(
            link_between_groups, _LINKS_SCHEMA
        )
    )
    leader_links_df = (
        groups_df.where("connected").select("family", explode("nodes")).toDF("a", "b")
    )
    return verified_links_df.unionByName(leader_links_df, allowMissingColumns=True)
