"""Brute-force reference implementations. Each point is an array row, and its index is its id."""

import numpy as np


def squared_distances(points, others=None):
    points = np.asarray(points, dtype=float)
    others = points if others is None else np.asarray(others, dtype=float)
    return sum(
        (points[:, None, axis] - others[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def find_reachable(adjacency, start):
    visited = frontier = np.arange(len(adjacency)) == start
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited


def dbscan(neighbours, min_points):
    """Return (cluster id, flag) for each point, given the ``neighbours`` adjacency matrix."""
    is_core = neighbours.sum(axis=1) >= min_points
    cluster_ids = np.zeros(len(is_core), dtype=int)
    for start in np.flatnonzero(is_core):
        if not cluster_ids[start]:
            members = neighbours[find_reachable(neighbours & is_core, start)].any(
                axis=0
            )
            cluster_ids[members & (cluster_ids == 0)] = cluster_ids.max() + 1
    flags = np.where(is_core, "core", np.where(cluster_ids > 0, "border", "noise"))
    return list(zip(cluster_ids.tolist(), flags.tolist()))


def find_knee(points):
    """Return (eps, sorted nearest-neighbour distances) for the distinct points."""
    curve = np.sort(
        np.sqrt(np.sort(squared_distances(np.unique(points, axis=0)), axis=1)[:, 1])
    )
    knee_scores = np.arange(len(curve)) - curve * (len(curve) - 1) / (
        curve[-1] - curve[0]
    )
    return curve[knee_scores.argmax()], curve


def mutual_reachability(points, min_points):
    distances = np.sqrt(squared_distances(points))
    core_distances = np.sort(distances, axis=1)[:, min_points - 1]
    return np.maximum(distances, np.maximum.outer(core_distances, core_distances))


def spanning_forest_weights(weights):
    """Return the sorted edge weights of a minimum spanning forest. An infinite weight means no edge."""
    unvisited = np.ones(len(weights), dtype=bool)
    cost = np.full(len(weights), np.inf)
    forest_weights = []
    while unvisited.any():
        vertex = np.flatnonzero(unvisited)[cost[unvisited].argmin()]
        forest_weights.append(cost[vertex])
        unvisited[vertex], cost = False, np.minimum(cost, weights[vertex])
    return sorted(weight for weight in forest_weights if np.isfinite(weight))


def principal_axes(values):
    """Return (unit principal components, variances) via SVD, with each component's largest loading positive."""
    _, singular_values, axes = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes])
    return axes * signs[:, None], singular_values**2 / (len(values) - 1)
