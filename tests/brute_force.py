"""Brute-force Python implementations of the graph algorithms, used as independent test oracles."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable


def connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, ignoring self-loops."""
    components: dict[Hashable, set] = {}
    for a, b in edges:
        if a != b:
            smaller, larger = sorted(
                (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
            )
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    return components


def shortest_routes(weights: dict[tuple, int], source: Hashable) -> dict:
    """Return (cost, hops) for each reachable node, relaxing all edges until convergence (Bellman-Ford)."""
    distances = {source: (0, 0)}
    while True:
        previous_distances = dict(distances)
        for (src, dst), weight in weights.items():
            if src in distances:
                candidate = (distances[src][0] + weight, distances[src][1] + 1)
                distances[dst] = min(candidate, distances.get(dst, candidate))
        if distances == previous_distances:
            return distances


def page_rank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute PageRank by power iteration, handling teleportation and dangling nodes explicitly."""
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        teleport_mass = sum(
            rank * (1 - damping if out_weights[node] else 1)
            for node, rank in ranks.items()
        )
        next_ranks = dict.fromkeys(nodes, teleport_mass / len(nodes))
        for (src, dst), weight in weights.items():
            next_ranks[dst] += damping * ranks[src] * weight / out_weights[src]
        ranks = next_ranks
    return ranks
