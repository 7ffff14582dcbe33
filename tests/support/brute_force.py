"""Brute-force reference implementations of the graph, spatial and fuzzy-matching algorithms."""

import math
from collections import defaultdict
from collections.abc import Iterable


def distances_from(start, adjacency: dict) -> dict:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - distances.keys()
        hops += 1
    return distances


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def find_components(edges: Iterable[tuple]) -> set[frozenset]:
    adjacency = build_adjacency(edges)
    components, unvisited = set(), set(adjacency)
    while unvisited:
        component = frozenset(distances_from(unvisited.pop(), adjacency))
        components.add(component)
        unvisited -= component
    return components


def nearest_sources_of(edges: Iterable[tuple], sources: Iterable) -> dict:
    """Map each reachable node to (hops, nearest source), breaking ties by the smallest source."""
    adjacency, nearest = build_adjacency(edges), {}
    for source in sources:
        for node, hops in distances_from(source, adjacency).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    return nearest


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(min(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 1)))
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[j - 1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]
