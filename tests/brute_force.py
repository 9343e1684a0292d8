"""Brute-force reference implementations of the matching algorithms."""

from collections.abc import Iterable


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def components(edges: Iterable[tuple[int, int]]) -> dict[int, frozenset[int]]:
    """Map each node in `edges` to its connected component."""
    component_by_node: dict[int, frozenset[int]] = {}
    for a, b in edges:
        merged = frozenset(
            {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
