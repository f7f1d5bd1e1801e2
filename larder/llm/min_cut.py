"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def min_cut_source_mask(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut, breaking ties by the smallest source side.

    A positive terminal capacity is an edge from the source to that node; a negative one is an edge to the sink.
    ``edges`` holds undirected ``(u, v, capacity)`` tuples.

    Flow is pushed along shortest augmenting paths from one node at a time. When a search finds no path to the sink,
    all visited nodes are permanently assigned to the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_mask = [False] * len(excess)

    for start in range(len(excess)):
        while excess[start] > 0 and not source_mask[start]:
            predecessors, end = _find_augmenting_path(
                start, residual, excess, source_mask
            )
            if end is None:
                for node in predecessors:
                    source_mask[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_mask


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    source_mask: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS from ``start`` and return the predecessor map and the first node with residual sink capacity, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_mask[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
