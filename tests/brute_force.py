"""Brute-force reference implementations used to compute expected results."""

import math
from collections import Counter, defaultdict


def great_circle_km(a, b) -> float:
    """Return the great-circle distance in km between two (lon, lat) points, using the angle between their vectors."""

    def to_unit_vector(point):
        lon, lat = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    u, v = to_unit_vector(a), to_unit_vector(b)
    return 2 * 6371.0088 * math.atan2(math.dist(u, v), math.dist(u, [-x for x in v]))


def rounded_km(a, b) -> float:
    return math.floor(great_circle_km(a, b) * 100 + 0.5) / 100


def min_distances(points, sites) -> dict:
    """Return the minimum rounded distance for each (point key, site key) pair."""
    distances = {}
    for point_key, point in points:
        for site_key, site_point in sites:
            distances[point_key, site_key] = min(
                distances.get((point_key, site_key), math.inf),
                rounded_km(point, site_point),
            )
    return distances


def greedy_assignment(distances: dict, capacity: int) -> list[tuple]:
    assignments, supplier_load = {}, Counter()
    for km, customer, supplier in sorted((km, *pair) for pair, km in distances.items()):
        if customer not in assignments and supplier_load[supplier] < capacity:
            assignments[customer] = (customer, supplier, km)
            supplier_load[supplier] += 1
    return list(assignments.values())


def components(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return component_ids


def page_rank(nodes, weights: Counter, iterations: int) -> dict:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]
