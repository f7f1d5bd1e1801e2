"""Find connected components of matching members in groups of any size, without materializing all pairs.

Each group is split into bounded-size blocks. A task runs union-find on a block, skips pairs that are already
connected and emits a spanning forest. Large groups are hashed into blocks twice with different salts, which connects
even a huge set of duplicates in linear time. Only the members still outside their group's largest component are then
compared against every block. That step is quadratic in the number of non-matching members, so groups with many of
them are first split into subgroups if the caller provides a lossless way to do so. No match is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from larder.llm.arrays import run_bounds
from larder.llm.batches import Columns, map_batches, split_batches
from larder.operators.graph import connected_components
from larder.operators.lookups import Lookup, lookup_join, materialize_lookup
from larder.operators.reshape import repartition_for_fan_out
from larder.sources.scratch import materialize, release

BLOCK_BYTES = 4 << 20
BLOCK_MEMBERS = 1024
_SMALL_GROUP_BLOCKS = 2

# Takes member contents and returns a function that, given a probe index and candidate indices, reports which match.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    known_edges: DataFrame | None = None,
    block_members: int = BLOCK_MEMBERS,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Connect ``node`` values that share a ``group`` and have matching ``content``, in addition to ``known_edges``.

    Returns each ``node`` and its ``component``, the smallest node connected to it. The smallest node itself has no row.
    ``narrow`` maps rows of ``group``, ``member`` and ``content`` to a finer ``group`` for each ``member`` that may have
    a match. Every matching pair must still share a group.
    """
    block_fraction = octet_length("content") / BLOCK_BYTES
    weight = least(greatest(block_fraction, lit(1 / block_members)), lit(0.5))
    members = materialize(
        members.withColumns({"member": monotonically_increasing_id(), "weight": weight})
    )
    large_groups = materialize_lookup(
        members.groupBy("group")
        .agg(ceil(F.sum("weight")).alias("blocks"))
        .filter("blocks > 1")
    )

    salts = when(col("blocks").isNull(), array(lit(0))).otherwise(array(lit(0), lit(1)))
    salted = lookup_join(members, large_groups, "group", "left").withColumn(
        "deal", explode(salts)
    )
    edges = _build_spanning_forests(
        _assign_tiles(salted, "deal", _assign_block("blocks", "deal"), asks=True),
        matcher,
    )
    components = connected_components(
        edges if known_edges is None else edges.union(known_edges)
    )
    if not large_groups.rows.isEmpty():
        large_group_members = lookup_join(members, large_groups, "group")
        components = _link_remaining_members(
            large_group_members,
            large_groups.size_bytes,
            components,
            matcher,
            block_members,
            narrow,
        )
    release(members)
    release(large_groups.rows)
    return components


def _link_remaining_members(
    members: DataFrame,
    lookup_bytes: int,
    components: DataFrame,
    matcher: Matcher,
    block_members: int,
    narrow: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Compare members outside their group's largest component against all other members of the group."""
    labelled = members.join(components, "node", "left").withColumn(
        "node", coalesce("component", "node")
    )
    labelled = materialize(labelled.drop("component"))
    n_remaining_blocks = ceil(F.sum("weight") - F.max("weight"))
    unresolved_groups = materialize(
        labelled.groupBy("group", "node")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("node", "weight").alias("largest"),
            n_remaining_blocks.alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    # When the remaining members fit in a few blocks, exhaustive comparison is cheaper than splitting the group.
    needs_split = (col("stray_blocks") > _SMALL_GROUP_BLOCKS) & lit(narrow is not None)
    if not unresolved_groups.filter(needs_split).isEmpty():
        group_members = lookup_join(
            labelled,
            Lookup(unresolved_groups.filter(needs_split), 2 * lookup_bytes),
            "group",
            "left_semi",
        )
        regrouped = (
            group_members.select("member", "node", "content")
            .join(narrow(group_members), "member")
            .drop("member")
        )
        components = link_within_groups(regrouped, matcher, components, block_members)
    if not unresolved_groups.filter(~needs_split).isEmpty():
        group_members = lookup_join(
            labelled,
            Lookup(unresolved_groups.filter(~needs_split), 2 * lookup_bytes),
            "group",
        )
        probes = group_members.filter("node != largest").withColumn(
            "block", _explode_block_ids("blocks")
        )
        # For two remaining members in different blocks, only the one in the lower block probes the other.
        n_probe_blocks = when(
            col("node") == col("largest"), col("stray_blocks")
        ).otherwise(_assign_block("stray_blocks") + 1)
        candidates = group_members.withColumn("askers", n_probe_blocks).withColumn(
            "stray_block", _explode_block_ids("askers")
        )
        tiles = _assign_tiles(
            probes, _assign_block("stray_blocks"), "block", asks=True
        ).union(
            _assign_tiles(
                candidates, "stray_block", _assign_block("blocks"), asks=False
            )
        )
        components = connected_components(
            _build_spanning_forests(tiles, matcher).union(components)
        )
    release(labelled)
    release(unresolved_groups)
    return components


def _assign_block(count_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("member", *salt_cols), count_col)


def _explode_block_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _assign_tiles(
    df: DataFrame, tile_x: Column | str, tile_y: Column | str, asks: bool
) -> DataFrame:
    return df.select(
        xxhash64("group", tile_x, tile_y).alias("tile"),
        lit(asks).alias("asks"),
        "node",
        "content",
    )


def _build_spanning_forests(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the spanning forest edges of each tile.

    Probe rows (``asks``) are compared with the tile's non-probe rows, or with each other if there are none.
    """
    sorted_tiles = repartition_for_fan_out(tiles, "tile").sortWithinPartitions(
        "tile", desc("asks")
    )
    return map_batches(
        sorted_tiles,
        "node long, component long",
        partial(_find_spanning_edges, matcher),
    )


def _find_spanning_edges(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        is_probe = batch["asks"].to_numpy(zero_copy_only=False)
        labels = nodes.copy()
        match_fn = matcher(batch["content"])
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            tile_labels = labels[start:stop]
            probe_stop = start + np.count_nonzero(is_probe[start:stop])
            for probe in range(start, min(probe_stop, stop - 1)):
                candidate_start = probe_stop if probe_stop < stop else probe + 1
                candidates = candidate_start + np.flatnonzero(
                    labels[candidate_start:stop] != labels[probe]
                )
                if len(candidates) and len(
                    matched_labels := labels[candidates[match_fn(probe, candidates)]]
                ):
                    labels_to_merge = np.append(matched_labels, labels[probe])
                    tile_labels[np.isin(tile_labels, labels_to_merge, kind="sort")] = (
                        labels_to_merge.min()
                    )
        yield [nodes[labels != nodes], labels[labels != nodes]]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches aligned to tile boundaries."""
    pending = []
    for batch in split_batches(batches, "content"):
        last_tile_start = run_bounds(batch["tile"].to_numpy())[-2]
        if last_tile_start or (pending and pending[0]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)
