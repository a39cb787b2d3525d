"""Brute-force reference implementations of the graph algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from tests.support.results import Row


def components(edges: Iterable[tuple]) -> dict[object, set]:
    """Map each node to its connected component, including the node itself."""
    component_by_node = {}
    for edge in edges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def tree_metrics(parents: dict, amounts: dict) -> Iterator[Row]:
    """Yield the root, depth and subtree totals for each node."""
    paths = {node: [node] for node in parents}
    for path in paths.values():
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
    for node, path in paths.items():
        has_root = parents[path[-1]] not in parents
        subtree = [candidate for candidate in parents if node in paths[candidate]]
        yield {
            "node": node,
            "root": path[-1] if has_root else None,
            "depth": len(path) - 1 if has_root else None,
            "subtree_nodes": len(subtree),
            "subtree_amount": sum(amounts[member] for member in subtree),
        }
