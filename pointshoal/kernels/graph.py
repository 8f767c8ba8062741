"""Graph algorithms on a bounded edge list with zero-based vertex ids."""

from __future__ import annotations

import numpy as np


def component_roots(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest vertex id in each vertex's connected component."""
    root = np.arange(n_vertices)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        a, b = root[a], root[b]
        is_cross_edge = a != b
        a, b = a[is_cross_edge], b[is_cross_edge]
    return root


def strong_component_roots(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the root of each vertex's strongly connected component (Tarjan, 1972, implemented iteratively)."""
    order = np.argsort(src)
    targets = dst[order].tolist()
    offsets = np.searchsorted(src[order], np.arange(n_vertices + 1)).tolist()
    # A vertex stays on ``stack`` until its root is known. ``lowlink`` is the lowest stack position it can reach.
    root = [-1] * n_vertices
    lowlink = [-1] * n_vertices
    stack = []
    path = []

    def visit(vertex: int) -> None:
        lowlink[vertex] = len(stack)
        path.append(
            (vertex, len(stack), targets[offsets[vertex] : offsets[vertex + 1]])
        )
        stack.append(vertex)

    for start in range(n_vertices):
        if root[start] < 0:
            visit(start)
        while path:
            vertex, position, successors = path[-1]
            if successors and lowlink[successors[-1]] < 0:
                visit(successors[-1])
            elif successors:
                if root[target := successors.pop()] < 0:
                    lowlink[vertex] = min(lowlink[vertex], lowlink[target])
            else:
                path.pop()
                while lowlink[vertex] == position < len(stack):
                    root[stack.pop()] = vertex
    return np.array(root, dtype=np.int64)


def build_spanning_forest(
    a: np.ndarray, b: np.ndarray, frozen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each component along its first outgoing edge until only those with a ``frozen`` vertex have any left.

    With edges sorted by weight this is Boruvka's algorithm. Returns the selected edges and each vertex's root.
    """
    root = np.arange(len(frozen))
    edge = np.flatnonzero(a != b)
    a, b, forest_edges = a[edge], b[edge], [edge[:0]]
    while True:
        first_edge = np.full(len(root), len(edge))
        for endpoint in (a, b):
            np.minimum.at(first_edge, endpoint, np.arange(len(edge)))
        first_edge[root[frozen]] = len(edge)
        selected = np.unique(first_edge[first_edge < len(edge)])
        if not len(selected):
            return np.concatenate(forest_edges), root
        forest_edges.append(edge[selected])
        merged = component_roots(len(root), a[selected], b[selected])
        root, a, b = merged[root], merged[a], merged[b]
        is_cross_edge = a != b
        edge = edge[is_cross_edge]
        a = a[is_cross_edge]
        b = b[is_cross_edge]
