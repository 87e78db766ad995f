"""Brute-force reference implementations used to verify the optimized algorithms."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import pairwise

import numpy as np
import regex

from faultsift.operators.boosting import BoostingSettings

_ATOM_PATTERN = regex.compile(
    r"(?s)(?P<m>[0-9]+(?:\.[0-9]+)?)|(?P<en>[^\P{L}\p{Han}]+)|(?P<x>\p{Han})|(?P<w>.)"
)


def segment(
    text: str,
    user_terms: Collection[str],
    base_tags: Mapping[str, str],
    surnames: Collection[str],
) -> list[tuple[str, str]]:
    """Segment a cleaned text into (term, tag) pairs."""
    tokens = [
        (atom.group(), atom.lastgroup, False) for atom in _ATOM_PATTERN.finditer(text)
    ]

    def merge_longest_matches(get_tag) -> None:
        start = 0
        while start < len(tokens):
            for stop in range(len(tokens), start, -1):
                span = tokens[start:stop]
                term = "".join(token[0] for token in span)
                tags = [
                    f"[{tag}]" if is_matched else tag for _, tag, is_matched in span
                ]
                if tag := get_tag(term, tags):
                    tokens[start:stop] = [(term, tag, True)]
                    break
            start += 1

    def all_unmatched(tags: list[str]) -> bool:
        return not any(tag.startswith("[") for tag in tags)

    merge_longest_matches(lambda term, tags: term in user_terms and "user")
    merge_longest_matches(
        lambda term, tags: all_unmatched(tags) and base_tags.get(term)
    )
    merge_longest_matches(
        lambda term, tags: tags in (["x"] * 2, ["x"] * 3)
        and term[0] in surnames
        and "nr"
    )
    merge_longest_matches(lambda term, tags: tags == ["m", "[q]"] and "mq")
    return [(term, tag) for term, tag, _ in tokens]


def find_leaf(tree: np.ndarray, features: np.ndarray) -> int:
    """Return the index of the leaf node that a feature vector reaches."""
    node = 0
    while tree[node]["feature"] >= 0:
        is_below = features[tree[node]["feature"]] < tree[node]["threshold"]
        node = tree[node]["below" if is_below else "above"]
    return node


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    settings: BoostingSettings,
) -> tuple[dict, np.ndarray]:
    """Fit gradient-boosted trees deterministically, using an exhaustive split search.

    Returns the nodes keyed by (round_no, class, path) and the per-row margins. Each node is
    either a (feature, threshold) split or a leaf score.
    """
    splits = [
        (f, (a + b) / 2)
        for f, column in enumerate(features.T)
        for a, b in pairwise(np.unique(column))
    ]
    is_above = np.array([features[:, f] >= t for f, t in splits], float)
    margins = np.zeros((len(features), num_classes))
    nodes = {}

    def soft_threshold(g):
        return np.sign(g) * np.maximum(abs(g) - settings.l1, 0)

    def structure_score(g, h):
        return soft_threshold(g) ** 2 / (h + settings.l2)

    def grow_tree(
        key: tuple, path: str, mask: np.ndarray, g: np.ndarray, h: np.ndarray
    ) -> np.ndarray:
        g_total, h_total = g @ mask, h @ mask
        g_above = is_above @ (g * mask)
        h_above = is_above @ (h * mask)
        gains = structure_score(g_above, h_above) + structure_score(
            g_total - g_above, h_total - h_above
        )
        gains -= structure_score(g_total, h_total)
        gains[np.minimum(h_above, h_total - h_above) < settings.min_child_weight] = 0
        if len(path) > settings.max_depth or gains.max() <= max(
            settings.min_gain, 1e-6
        ):
            nodes[*key, path] = (
                -settings.learning_rate
                * soft_threshold(g_total)
                / (h_total + settings.l2)
            )
            return mask * nodes[*key, path]
        best = np.flatnonzero(gains >= gains.max() * (1 - 1e-9))[0]
        nodes[*key, path] = splits[best]
        below_scores = grow_tree(key, path + "0", mask * (1 - is_above[best]), g, h)
        return below_scores + grow_tree(key, path + "1", mask * is_above[best], g, h)

    for round_no in range(1, settings.rounds + 1):
        p = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        for k in range(num_classes):
            g, h = p[:, k] - (labels == k), 2 * p[:, k] * (1 - p[:, k])
            margins[:, k] += grow_tree((round_no, k), "r", np.ones(len(features)), g, h)
    return nodes, margins


def nearest_neighbours(
    vectors: Mapping[str, list[float]], k: int
) -> dict[str, list[tuple[str, float]]]:
    """Return each term's `k` nearest neighbours as (neighbour, cosine similarity) pairs."""
    terms = sorted(term for term, vector in vectors.items() if any(vector))
    unit_vectors = np.array([vectors[term] for term in terms], np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    neighbours = {}
    for i, term in enumerate(terms):
        similarities = unit_vectors @ unit_vectors[i]
        order = np.argsort(-similarities.round(9), kind="stable")
        neighbours[term] = [(terms[j], similarities[j]) for j in order[order != i][:k]]
    return neighbours
