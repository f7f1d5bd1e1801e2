"""Format conversations for training with a compiled chat template, and parse the default format back into turns."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from larder.llm.batches import Columns, map_batches, split_batches, sanitize_text
from larder.llm.templates import compile_template
from larder.operators.lookups import lookup_join, materialize_lookup
from larder.operators.ranking import with_running_total
from larder.session import get_shuffle_partition_count
from larder.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHAT_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start + escape_line(message.role) + "\n" -}}
    {% if message.role == "assistant" -%}
        {% generation %}{{ escape(message.text) }}{% endgeneration -%}
    {% else -%}
        {{ escape(message.text) -}}
    {% endif -%}
    {{ turn_end + "\n" -}}
{% endfor -%}
{% if add_generation_prompt %}{{ turn_start + "assistant\n" }}{% endif -%}
"""
CHAT_CONSTANTS = {
    "turn_start": TURN_START,
    "turn_end": TURN_END,
    "add_generation_prompt": False,
}

PART_FIELDS = "conv_id long, first_turn long, is_whole boolean, text string, loss_spans array<struct<start: int, stop: int>>"
SUMMARY_FIELDS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ROWS_PER_BATCH = 64


def escape(text: str) -> str:
    """Double existing backslashes and insert one into every ``<|``, so the text cannot inject a special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    """Like ``escape``, but also escape newlines."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    """Undo ``escape`` or ``escape_line``."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def format_conversations(
    turns: DataFrame,
    template: str = CHAT_TEMPLATE,
    constants: Mapping[str, object] | None = None,
    part_turns: int = 1_024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` with ``loss_spans`` in code points.

    Each conversation produces one row with ``is_whole`` set, unless it exceeds ``part_turns`` turns or
    ``part_chars`` characters. Longer ones are split into parts, which separate tasks may render; concatenating
    them in ``first_turn`` order gives the full text. The template is compiled up front, so an invalid one fails
    before any Spark job runs.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and text, and duplicate
    rows are all rendered. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input returns an empty result.
    """
    functions = {"escape": escape, "escape_line": escape_line}
    render = compile_template(
        template, CHAT_CONSTANTS | dict(constants or {}), functions
    )
    conv_key = struct(col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    rows = turns.select(
        conv_key,
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    order_by = [asc_nulls_last("turn"), asc("role"), asc("text")]
    part_keys = ["conversation", "before"]

    long_convs = materialize_lookup(
        rows.groupBy("conversation")
        .agg(count("*").alias("length"))
        .filter(col("length") > part_turns)
    )
    with_offsets = rows.withColumns(
        {"length": lit(None).cast("long"), "before": lit(0)}
    )
    if not long_convs.rows.isEmpty():
        long_conv_turns = _split_into_parts(
            lookup_join(rows, long_convs, "conversation"), order_by, part_turns
        )
        with_offsets = lookup_join(
            with_offsets, long_convs, "conversation", "left_anti"
        ).unionByName(long_conv_turns)
    part_window = Window.partitionBy(*part_keys).orderBy(*order_by)
    unbounded_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_lengths = with_offsets.withColumn(
        "length", coalesce("length", count("*").over(unbounded_window))
    )
    sorted_turns = with_lengths.sortWithinPartitions(*part_keys, *order_by)
    return map_batches(
        sorted_turns,
        PART_FIELDS,
        _as_batch_function(partial(_render_parts, render, part_chars)),
    )


def summarize_formatted_conversations(parts: DataFrame) -> DataFrame:
    """Parse and summarise each conversation in the default format, to verify that formatting was lossless.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Single-part conversations are summarised before
    the shuffle. The parts of a longer one must stream through one task, since the hash is computed sequentially.
    """

    def summarize_map_side(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            if row["is_whole"]:
                yield row["conv_id"], 0, True, None, None, _summarize_conversation(
                    [row]
                )
            else:
                yield *row.values(), None

    def summarize_reduce_side(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, summary), group in groupby(
            rows, itemgetter("conv_id", "summary")
        ):
            yield conv_id, *(
                summary.values() if summary else _summarize_conversation(group)
            )

    parts = parts.select("conv_id", "first_turn", "is_whole", "text", "loss_spans")
    mapped = map_batches(
        parts,
        f"{PART_FIELDS}, summary struct<{SUMMARY_FIELDS}>",
        _as_batch_function(summarize_map_side),
    )
    sorted_parts = mapped.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(
        sorted_parts,
        f"conv_id long, {SUMMARY_FIELDS}",
        _as_batch_function(summarize_reduce_side),
    )


def _split_into_parts(
    rows: DataFrame, order_by: list[Column], part_turns: int
) -> DataFrame:
    """Add ``before``, the number of turns preceding each row's part.

    Turns are counted over range partitions, and even identical rows can be spread across partitions.
    """
    partitioned = rows.withColumn("range", spark_partition_id()).repartitionByRange(
        get_shuffle_partition_count(rows.sparkSession),
        "conversation",
        *order_by,
        "range",
    )
    materialized = materialize(partitioned.withColumn("range", spark_partition_id()))
    turn_index = col("running_total") - 1
    numbered = with_running_total(
        materialized, ["conversation"], col("range"), order_by, lit(1)
    )
    return numbered.select(
        *rows.columns, (turn_index - turn_index % part_turns).alias("before")
    )


def _as_batch_function(
    transform_rows: Callable[[Iterator[dict]], Iterator[tuple]],
) -> Callable:
    """Wrap a row-iterator function as a batch function for ``map_batches``."""

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row for batch in split_batches(batches, "text") for row in batch.to_pylist()
        )
        return (
            list(zip(*chunk))
            for chunk in batched(transform_rows(rows), _ROWS_PER_BATCH)
        )

    return transform_batches


def _render_parts(
    render: Callable, part_chars: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    for (conv_key, first_turn, n_turns), group in groupby(
        rows, itemgetter("conversation", "before", "length")
    ):
        for messages in _chunk_messages(
            part_chars, map(itemgetter("role", "text"), group)
        ):
            yield conv_key["conv_id"], first_turn, len(messages) == n_turns, *render(
                messages, first_turn, n_turns
            )
            first_turn += len(messages)


def _chunk_messages(
    target_chars: int, messages: Iterable[tuple[str, str]]
) -> Iterator[list[tuple[str, str]]]:
    """Yield chunks of messages, starting a new chunk once the current one reaches ``target_chars`` characters."""
    chunk, chunk_chars = [], 0
    for role, text in messages:
        if chunk_chars >= target_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append((role, text))
        chunk_chars += len(role) + len(text) + 1
    yield chunk


def _summarize_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in _TURN.findall(part["text"]):
            turns_digest.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["stop"]])
            loss_digest.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
