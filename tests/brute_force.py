"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

import numpy as np


def normalize_text(text: str) -> str:
    return text.strip(" ").lower()


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def find_similar_pairs(
    sets: Mapping[int, set], threshold: float, min_size: int
) -> set[tuple]:
    eligible_ids = sorted(
        set_id for set_id, members in sets.items() if len(members) >= min_size
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    )
    return {
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared / n_union >= threshold
    }


def components(memberships: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, given (node, group) rows."""
    component_by_node, first_node_by_group = {}, {}
    for node, group in memberships:
        component = component_by_node.setdefault(node, {node})
        if group is not None:
            merged = (
                component
                | component_by_node[first_node_by_group.setdefault(group, node)]
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def pagerank(
    nodes: Iterable[Hashable], edges: Iterable[tuple], damping: float = 0.85
) -> dict:
    """Solve for the exact stationary distribution. Each (source, target) pair adds one unit of edge weight."""
    index = {node: position for position, node in enumerate(set(nodes))}
    weights = np.zeros((len(index), len(index)))
    for source, target in edges:
        weights[index[source], index[target]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transition_matrix.T, np.ones(len(index))
    )
    return dict(zip(index, scores / scores.sum()))


def roc_auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    differences = np.subtract.outer(list(positives), list(negatives))
    return float(np.mean(np.sign(differences)) + 1) / 2
