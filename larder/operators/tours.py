"""Travelling salesman heuristics for round trips from a depot through a set of stops.

Stops are reference locations, not customers, so trip size does not grow with the customer base. Each trip is
planned in a single task, using memory proportional to its number of stops.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from larder.functions.geo import EARTH_RADIUS_KM, to_cartesian_km
from larder.operators.reshape import repartition_for_fan_out
from larder.session import configure_worker_imports

# A 2-opt move must save more than a millimetre, so that rounding errors cannot cause an infinite loop.
_MIN_IMPROVEMENT_KM = 1e-6


def plan_round_trips(stops: DataFrame, trip_key: str) -> DataFrame:
    """Order each trip's stops, which must be distinct, have coordinates in ``point`` and share one ``depot``.

    Adds a 1-based ``position``, ``leg_km`` from the previous stop or the depot, and ``trip_km`` including the return
    leg. Each trip is 2-optimal and at most twice as long as the minimum spanning tree of its depot and stops.
    """
    configure_worker_imports(stops.sparkSession)
    schema = f"{stops.schema.toNullable().toDDL()}, position int, leg_km double, trip_km double"
    with_positions = stops.select(
        "*",
        struct(to_cartesian_km("depot"), to_cartesian_km("point")).alias("_positions"),
    )
    return (
        repartition_for_fan_out(with_positions, trip_key)
        .groupBy(trip_key)
        .applyInArrow(_plan_trip, schema)
    )


def _plan_trip(stops: pa.Table) -> pa.Table:
    coordinates = np.column_stack(
        stops.select(["_positions"]).flatten().flatten().columns
    )
    # Sort so that the trip is deterministic regardless of input row order.
    sort_indices = np.lexsort(coordinates.T)
    nodes = np.vstack([coordinates[:1, :3], coordinates[sort_indices, 3:]])
    tour = _apply_two_opt(nodes, _build_mst_tour(nodes))
    leg_distances = _great_circle_km(nodes[tour[:-1]], nodes[tour[1:]])
    return (
        stops.drop_columns("_positions")
        .take(sort_indices[tour[1:-1] - 1])
        .append_column("position", pa.array(np.arange(1, len(nodes), dtype=np.int32)))
        .append_column("leg_km", pa.array(leg_distances[:-1]))
        .append_column("trip_km", pa.repeat(leg_distances.sum(), len(stops)))
    )


def _great_circle_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_KM
        * np.arctan2(np.linalg.norm(a - b, axis=-1), np.linalg.norm(a + b, axis=-1))
    )


def _build_mst_tour(nodes: np.ndarray) -> np.ndarray:
    """Build a tour from a minimum spanning tree rooted at node 0 (Prim), inserting each new node after its parent.

    Closer nodes have a larger dot product of their positions, which is much cheaper to compute than a distance.
    """
    successors, parents = np.zeros((2, len(nodes)), np.int64)
    best_dots = nodes @ nodes[0]
    is_unvisited = np.arange(len(nodes)) > 0
    for _ in nodes[1:]:
        node = np.where(is_unvisited, best_dots, -np.inf).argmax()
        successors[node], successors[parents[node]], is_unvisited[node] = (
            successors[parents[node]],
            node,
            False,
        )
        node_dots = nodes @ nodes[node]
        parents[node_dots > best_dots], best_dots = node, np.maximum(
            node_dots, best_dots
        )
    tour = [0]
    for _ in nodes:
        tour.append(successors[tour[-1]])
    return np.array(tour)


def _apply_two_opt(nodes: np.ndarray, tour: np.ndarray) -> np.ndarray:
    """Reverse segments of a closed tour until no reversal shortens it (2-opt)."""
    path, improved = nodes[tour], True
    leg_dots = np.einsum("ij,ij->i", path[:-1], path[1:])
    while improved:
        improved = False
        for start in range(1, len(tour) - 2):
            entry_dots = path[start + 1 : -1] @ path[start - 1]
            exit_dots = path[start + 2 :] @ path[start]
            # A reversal can shorten the tour only if one of its new legs is shorter than the leg it replaces.
            ends = (
                start
                + 1
                + np.flatnonzero(
                    (entry_dots > leg_dots[start - 1])
                    | (exit_dots > leg_dots[start + 1 :])
                )
            )
            old_km = _great_circle_km(path[start - 1], path[start]) + _great_circle_km(
                path[ends], path[ends + 1]
            )
            savings = (
                old_km
                - _great_circle_km(path[start - 1], path[ends])
                - _great_circle_km(path[start], path[ends + 1])
            )
            if savings.max(initial=0) > _MIN_IMPROVEMENT_KM:
                end, improved = ends[savings.argmax()], True
                for segment in (
                    tour[start : end + 1],
                    path[start : end + 1],
                    leg_dots[start:end],
                ):
                    segment[:] = segment[::-1]
                leg_dots[start - 1], leg_dots[end] = (
                    path[start - 1] @ path[start],
                    path[end] @ path[end + 1],
                )
    return tour
