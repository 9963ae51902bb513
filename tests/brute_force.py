"""Brute-force reference implementations used to verify the graph algorithms."""

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations


def connected_groups(
    nodes: Iterable[Hashable], has_edge: Callable
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by checking every pair."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]
