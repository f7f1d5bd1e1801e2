"""Pattern matching on event types within sessions, without sorting an entire session.

1. Events are run-length encoded by type within each slice, and the runs are numbered across their session.
2. Runs are partitioned into blocks, each with a few runs of lookahead, and all candidate matches are collected.
3. A finite automaton selects the leftmost non-overlapping matches. Its state is the number of runs that the current
   match still covers. Each block is reduced to a transition table that maps every entry state to its outcome,
   and only those transitions are composed across the session.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from larder.functions.numbers import integer_divide
from larder.operators.sequences import Bursts, event_order
from larder.session import configure_worker_imports
from larder.sources.scratch import materialize

_SLICE_KEYS = ["session_id", "_slice"]
_BLOCK_KEYS = ["session_id", "first_run"]


class Step(NamedTuple):
    """A pattern step matching a full run of ``at_least`` to ``at_most`` events. Optional if ``at_least`` is 0."""

    name: str
    event_type: str
    at_least: int = 1
    at_most: int | None = None


def find_matches(
    events: DataFrame,
    bursts: Bursts,
    steps: Sequence[Step],
    not_followed_by: Sequence[str] = (),
    block_runs: int = 1024,
) -> DataFrame:
    """Find contiguous matches of ``steps`` that are not directly followed by an event type in ``not_followed_by``.

    Events must be deduplicated and have a session and a timestamp; filter out any that a match may skip. A step
    consumes an entire run, never part of one. When matches overlap, the earlier one is kept.

    Returns ``session_id``, a 1-based ``match_number``, ``started_at``, ``ended_at``, an event count column named after
    each step, and ``next_type``, which is null at the end of a session.
    """
    _validate_steps(steps)
    configure_worker_imports(events.sparkSession)
    block_runs = max(block_runs, len(steps))
    blocks = materialize(
        _find_candidates(
            run_fragments(events, bursts), steps, not_followed_by, block_runs
        )
    )

    states = sequence(lit(0), lit(len(steps) - 1))
    outcomes = transform(
        states, lambda covered_runs: _select_matches(col("first_run") + covered_runs)
    )
    transition = transform(
        outcomes, lambda outcome: array(outcome["free"], F.size(outcome["picked"]))
    )
    transitions = blocks.select(*_BLOCK_KEYS, transition.alias("transition"))
    # A session's first block starts in the initial state, so most sessions can skip composition.
    long_sessions = transitions.join(
        blocks.filter("first_run > 0").select("session_id"), "session_id", "left_semi"
    )
    sorted_df = long_sessions.repartition("session_id").sortWithinPartitions(
        *_BLOCK_KEYS
    )
    entry_states = sorted_df.mapInArrow(
        _compose_transitions,
        "session_id string, first_run bigint, free bigint, earlier bigint",
    )

    matches = transform(
        _select_matches(zeroifnull("free"))["picked"],
        lambda index: get("candidates", index),
    )
    return (
        blocks.join(entry_states, _BLOCK_KEYS, "left")
        .select("session_id", "earlier", posexplode(matches).alias("place", "match"))
        .select(
            "session_id",
            (zeroifnull("earlier") + col("place") + 1).alias("match_number"),
            "match.started_at",
            "match.ended_at",
            *[
                col("match.sizes")[index].alias(step.name)
                for index, step in enumerate(steps)
            ],
            "match.next_type",
        )
    )


def run_fragments(events: DataFrame, bursts: Bursts) -> DataFrame:
    """Run-length encode ``event_type`` into one row per run and slice, with a 0-based ``run`` index per session."""
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*event_order(events))
    type_key = struct("event_type")
    fragments = (
        bursts.slice(events)
        .withColumn("turns", type_key != lag(type_key).over(slice_window))
        .withColumn("place", count_if("turns").over(slice_window))
        .groupBy(*_SLICE_KEYS, "place", "event_type")
        .agg(
            count("*").alias("size"),
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
        )
    )
    session_window = Window.partitionBy("session_id").orderBy("_slice")
    starts_new_run = coalesce(
        col("first") != lag("last").over(session_window), lit(False)
    )
    offsets = (
        fragments.groupBy(*_SLICE_KEYS)
        .agg(min_by(type_key, "place"), max_by(type_key, "place"), F.max("place"))
        .toDF(*_SLICE_KEYS, "first", "last", "turns")
        .withColumn("added", col("turns") + starts_new_run.cast("long"))
        .select(
            *_SLICE_KEYS,
            (F.sum("added").over(session_window) - col("turns")).alias("offset"),
        )
    )
    numbered = fragments.join(offsets, _SLICE_KEYS, "left").withColumn(
        "run", col("offset") + col("place")
    )
    return numbered.select(
        "session_id", "run", "event_type", "size", "started_at", "ended_at"
    )


def _validate_steps(steps: Sequence[Step]) -> None:
    if not any(step.at_least > 0 for step in steps):
        raise ValueError("A pattern needs a step that cannot be absent")
    if any(
        step.event_type == next_step.event_type for step, next_step in pairwise(steps)
    ):
        raise ValueError(
            "Neighbouring steps need different types, as the first would take the whole run"
        )


def _find_candidates(
    fragments: DataFrame,
    steps: Sequence[Step],
    not_followed_by: Sequence[str],
    block_runs: int,
) -> DataFrame:
    """Return the sorted match ``candidates`` of each block that has any, keyed by session and ``first_run``."""
    earliest_start = greatest(col("run") - len(steps), lit(0))
    block_ids = array_distinct(
        array(
            *[integer_divide(run, block_runs) for run in (col("run"), earliest_start)]
        )
    )
    runs = (
        fragments.withColumn("block", explode(block_ids))
        .withColumn("first_run", col("block") * block_runs)
        .repartition(*_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS, "run", "event_type")
        .agg(
            F.sum("size").alias("size"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("run")
    lookahead = col("ahead")
    leads = [
        lead(struct("event_type", "size", "ended_at"), n).over(block_window)
        for n in range(len(steps) + 1)
    ]

    def consume_run(acc: Column, event_type: Column) -> Column:
        run = get(lookahead, acc["length"])
        size = when(run["event_type"] == event_type, run["size"]).otherwise(0)
        length = acc["length"] + (size > 0).cast("int")
        return struct(
            length.alias("length"), array_append(acc["sizes"], size).alias("sizes")
        )

    empty_match = struct(
        lit(0).alias("length"), array().cast("array<bigint>").alias("sizes")
    )
    parsed = aggregate(
        lit([step.event_type for step in steps]), empty_match, consume_run
    )
    next_type = get(lookahead, col("length"))["event_type"]
    is_match = next_type.isNull() | ~next_type.isin(list(not_followed_by))
    for index, step in enumerate(steps):
        is_match &= col("sizes")[index].between(
            step.at_least, 2**63 - 1 if step.at_most is None else step.at_most
        )
    ended_at = get(lookahead, col("length") - 1)["ended_at"].alias("ended_at")
    candidate = struct(
        "run", "length", "started_at", ended_at, "sizes", next_type.alias("next_type")
    )
    return (
        runs.withColumn("ahead", array(*leads))
        .filter(col("run") < col("first_run") + block_runs)
        .select("*", inline(array(parsed)))
        .filter(is_match)
        .groupBy(*_BLOCK_KEYS)
        .agg(sort_array(collect_list(candidate)).alias("candidates"))
    )


def _select_matches(first_free_run: Column) -> Column:
    """Run the automaton over a block, returning the ``picked`` candidate indices and the next ``free`` run."""

    def advance(state: Column, index: Column) -> Column:
        candidate = get("candidates", index)
        next_free_run = candidate["run"] + candidate["length"]
        selected = array_append(state["picked"], index)
        next_state = struct(next_free_run.alias("free"), selected.alias("picked"))
        return when(candidate["run"] >= state["free"], next_state).otherwise(state)

    initial_state = struct(
        first_free_run.alias("free"), array().cast("array<int>").alias("picked")
    )
    return aggregate(sequence(lit(0), F.size("candidates") - 1), initial_state, advance)


def _compose_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose sorted transitions into each block's first ``free`` run and its session's ``earlier`` match count."""
    session_id = None
    next_free_run = 0
    prior_matches = 0
    for batch in batches:
        entry_states = []
        for block in batch.to_pylist():
            if block["session_id"] != session_id:
                session_id = block["session_id"]
                next_free_run = 0
                prior_matches = 0
            entry_states.append((next_free_run, prior_matches))
            next_free_run, match_count = block["transition"][
                max(next_free_run - block["first_run"], 0)
            ]
            prior_matches += match_count
        state_arrays = [
            pa.array([state[index] for state in entry_states], pa.int64())
            for index in range(2)
        ]
        yield pa.record_batch(
            [*batch.select(_BLOCK_KEYS).columns, *state_arrays],
            [*_BLOCK_KEYS, "free", "earlier"],
        )
