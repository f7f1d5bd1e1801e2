"""Graph algorithms as iterative joins. State is checkpointed to scratch, so executor loss costs only a few iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from larder.operators.lookups import (
    Lookup,
    lookup_join,
    materialize_lookup,
    repeated_lookups,
)
from larder.operators.reshape import create_small_df, union_by_name
from larder.sources.scratch import materialize, release, scratch_scope

PAGE_RANK_PASSES_PER_WRITE = 5
# The ID of PageRank's virtual base node, and the size of a node ID plus one value.
_BASE_NODE_ID = -1
_BYTES_PER_NODE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node in their component, given undirected edges as two non-null columns.

    Returns ``node`` and ``component``. Isolated nodes and the smallest node of each component are omitted.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is rewired
    to the grandparent, and all other edges are rewired to the parents of their endpoints. Path lengths halve
    each time, until every component is a star around its smallest node.
    """
    edges = materialize_lookup(_canonicalize_edges(edges))
    changed = True
    while changed:
        with scratch_scope() as retain:
            rewired = materialize_lookup(_rewire_edges(edges))
            retain(rewired.rows)
        release(edges.rows)
        edges = rewired
        changed = not rewired.rows.filter("moved").isEmpty()
    return edges.rows.select(col("high").alias("node"), col("low").alias("component"))


def _rewire_edges(edges: Lookup) -> DataFrame:
    parents = edges.rows.groupBy("high").agg(F.min("low"))
    high_parents = Lookup(parents.toDF("high", "high_parent"), edges.size_bytes)
    low_parents = Lookup(parents.toDF("low", "low_parent"), edges.size_bytes)
    joined = lookup_join(
        lookup_join(edges.rows, low_parents, "low", "left"), high_parents, "high"
    )
    is_parent_edge = col("low") == col("high_parent")
    source = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    target = coalesce("low_parent", "low")
    return (
        joined.filter(source != target)
        .groupBy(
            greatest(source, target).alias("high"), least(source, target).alias("low")
        )
        .agg(bool_or(~is_parent_edge | col("low_parent").isNotNull()).alias("moved"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    without_self_loops = edges.filter(col(src) != col(dst))
    return without_self_loops.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    ).distinct()


def edges_by_shared_key(members: DataFrame, node_column: str, key: str) -> DataFrame:
    """Build an edge from each node to the smallest node with the same key, avoiding an all-pairs join."""
    representatives = (
        members.groupBy(key)
        .agg(F.min(node_column).alias("leader"), F.max(node_column).alias("last"))
        .filter(col("leader") < col("last"))
        .drop("last")
    )
    return lookup_join(members, representatives, key).select(node_column, "leader")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank for distinct ``node`` values, given edges with ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score uniformly. Each score is the sum of incoming edge contributions and a
    base score common to all nodes. A virtual node holds the base score, so an iteration is a single join and sum.
    """
    node_ids = materialize(
        nodes.select("node", monotonically_increasing_id().alias("source"))
    )
    node_count = node_ids.count()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    scores = checkpoint = create_small_df(
        nodes.sparkSession,
        "source bigint, amount double",
        [(_BASE_NODE_ID, 1 / node_count)],
    )
    with scratch_scope() as retain:
        transitions = _build_transition_matrix(node_ids, edges, node_count, damping)
        with repeated_lookups(
            transitions, "source", _BYTES_PER_NODE * (node_count + 1)
        ) as join_transitions:
            for iteration in range(1, iterations + 1):
                scores = (
                    join_transitions(scores)
                    .groupBy("target")
                    .agg(expr("sum(amount * share)"))
                    .toDF("source", "amount")
                )
                if (
                    iteration % PAGE_RANK_PASSES_PER_WRITE == 0
                    or iteration == iterations
                ):
                    scores = retain(materialize(scores))
                    release(checkpoint)
                    checkpoint = scores
    base_score = scores.filter(col("source") == _BASE_NODE_ID).select("amount").scalar()
    return node_ids.join(scores, "source", "left").select(
        "node", (zeroifnull("amount") + base_score).alias("score")
    )


def _build_transition_matrix(
    node_ids: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score that each ``source`` ID sends to ``target`` per iteration, base node included."""
    raw_edges = materialize(
        edges.select("source", "target", "weight").toDF("from", "to", "weight")
    )
    sources = node_ids.toDF("from", "source")
    targets = node_ids.toDF("to", "target")
    edges = materialize(
        raw_edges.join(sources, "from").join(targets, "to").drop("from", "to")
    )
    out_weights = Lookup(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow")),
        _BYTES_PER_NODE * node_count,
    )
    edge_probability = (damping * col("weight") / col("outflow")).alias("share")
    edge_entries = lookup_join(edges, out_weights, "source").select(
        "source", "target", edge_probability
    )
    teleport_probability = (
        when(col("outflow").isNull(), 1.0).otherwise(1 - damping) / node_count
    )
    base_entries = lookup_join(node_ids, out_weights, "source", "left").select(
        "source",
        lit(_BASE_NODE_ID).alias("target"),
        teleport_probability.alias("share"),
    )
    # Every node's score includes the base score, so the base node's transitions are the sum over all nodes.
    entries = union_by_name([edge_entries, base_entries]).withColumn(
        "source", explode(array("source", lit(_BASE_NODE_ID)))
    )
    return materialize(
        entries.groupBy("source", "target").agg(F.sum("share").alias("share"))
    )
