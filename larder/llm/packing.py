"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each partition keeps a fixed number of open windows (bins). A document goes into the window with the tightest fit;
if it fits in none, the fullest window is emitted. Windows still open at the end are repacked, merging a bounded
number of partitions at a time until one group remains. Only these leftover windows are shuffled.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
)

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    flatten_bytes,
    list_lengths,
    ranges,
)
from larder.llm.batches import (
    Columns,
    map_batches,
    split_batches,
    sanitize_text,
    with_computed_columns,
)
from larder.llm.token_ids import TextEncoder
from larder.operators.reshape import union_by_name
from larder.sources.scratch import materialize

# ``leftover_of`` is null for a finished sequence; otherwise it is the group whose window was still open.
_FIELDS = "doc_id long, start long, doc_tokens long, ids binary, length long, sequence_id long, offset long, leftover_of long"
_TOKEN_ID_DTYPE = np.dtype("<u4")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview | bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _TOKEN_ID_DTYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        ids = memoryview(self.ids)
        byte_offset = length * _TOKEN_ID_DTYPE.itemsize
        return self._replace(ids=ids[:byte_offset]), self._replace(
            start=self.start + length, ids=ids[byte_offset:]
        )


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class PackingLimits(NamedTuple):
    """The sequence length, maximum number of open windows, and maximum padding in an emitted window."""

    sequence_tokens: int
    open_windows: int
    max_padding: int


class BestFitPacker:
    """Best-fit packer for one group. Open windows are sorted by ascending remaining capacity."""

    def __init__(self, limits: PackingLimits, level: int, group: int):
        self._limits, self._group = limits, group
        self._next_id = level << 56 | group << 32
        self._open: list[_Window] = []
        self._rows: list[tuple] = []

    def place(self, piece: Piece) -> None:
        """Pack a piece, splitting it if it exceeds the sequence length or a window would need too much padding."""
        capacity = self._limits.sequence_tokens
        while piece.length:
            best_fit_index = bisect_left(
                self._open, piece.length, key=attrgetter("room")
            )
            if best_fit_index < len(self._open):
                window = self._open.pop(best_fit_index)
            elif (
                piece.length >= capacity or len(self._open) < self._limits.open_windows
            ):
                window = _Window(capacity)
            elif self._open[0].room > self._limits.max_padding:
                window = self._open.pop(0)
            else:
                self._emit(self._open.pop(0))
                window = _Window(capacity)
            head, piece = piece.cut(min(piece.length, window.room))
            window.pieces.append(head._replace(ids=bytes(head.ids)))
            window.room -= head.length
            if window.room:
                insort(self._open, window, key=attrgetter("room"))
            else:
                self._emit(window)

    def close(self, final: bool) -> None:
        """Flush the open windows.

        If ``final``, first repack the emptiest windows into the fullest. Otherwise, emit them as leftovers.
        """
        while final and len(self._open) > 1:
            emptiest = self._open.pop()
            self._limits = self._limits._replace(open_windows=len(self._open))
            for piece in emptiest.pieces:
                self.place(piece)
        while self._open:
            self._emit(self._open.pop(), None if final else self._group)

    def drain(self) -> Iterator[Columns]:
        """Yield the pieces emitted since the last call, as columns."""
        rows, self._rows = self._rows, []
        if rows:
            yield list(zip(*rows))

    def _emit(self, window: _Window, leftover_of: int | None = None) -> None:
        offset = 0
        for piece in window.pieces:
            self._rows.append(
                (*piece, piece.length, self._next_id, offset, leftover_of)
            )
            offset += piece.length
        self._next_id += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = 4096,
    open_windows: int = 64,
    max_padding: int = 16,
    merge_fan_in: int = 16,
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, and return one row per packed document piece.

    Each row has the integer ``doc_id``, the piece's ``start`` within the document's ``doc_tokens``, its ``length``,
    its ``ids`` as little-endian 32-bit integers, a ``sequence_id`` and its ``offset`` in that sequence. At most one
    sequence needs more than ``max_padding`` padding tokens; with ``max_padding=sequence_tokens`` only documents
    longer than a sequence are split. A merge task reads at most ``merge_fan_in`` times ``open_windows`` windows.
    Which documents share a sequence depends on the partitioning, so the result is materialized to keep it stable
    across reads.

    A null or empty text produces only ``end_id``. Every row is packed, even if its key is null or duplicated. Ties
    between equally full windows go to the one that reached that size first. Other columns are ignored, and empty
    input produces empty output.
    """
    if min(sequence_tokens, open_windows) < 1 or merge_fan_in < 2:
        raise ValueError(
            "sequence_tokens and open_windows must be positive, and merge_fan_in at least 2"
        )
    limits = PackingLimits(sequence_tokens, open_windows, max_padding)
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    levels = [
        materialize(
            map_batches(
                texts, _FIELDS, partial(_pack_partition, encoder, end_id, limits)
            )
        )
    ]

    max_group = levels[0].agg(F.max("leftover_of")).first()[0]
    final = max_group is None
    while not final:
        max_group //= merge_fan_in
        final = max_group == 0
        leftovers = (
            levels[-1]
            .filter(col("leftover_of").isNotNull())
            .withColumn("group", floor(col("leftover_of") / merge_fan_in))
            .repartition("group")
            .sortWithinPartitions("group", "sequence_id", "offset")
        )
        levels.append(
            materialize(
                map_batches(
                    leftovers,
                    _FIELDS,
                    partial(_merge_windows, limits, len(levels), final),
                )
            )
        )
    packed_pieces = union_by_name(levels).filter(col("leftover_of").isNull())
    return packed_pieces.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and the start ``offsets`` of its pieces.

    A sequence is padded to ``sequence_tokens``, unless its ``n_tokens`` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )

    def pad_sequences(binary_ids: pa.Array) -> Columns:
        id_bytes, bounds = flatten_bytes(binary_ids)
        lengths = np.diff(bounds) // _TOKEN_ID_DTYPE.itemsize
        padded_bounds = lengths_to_bounds(
            np.where(lengths & (lengths - 1) == 0, lengths, sequence_tokens)
        )
        ids = np.full(padded_bounds[-1], pad_id, np.int32)
        ids[ranges(padded_bounds[:-1], lengths)] = id_bytes.view(_TOKEN_ID_DTYPE)
        return [to_list_array(ids, padded_bounds)]

    padded = with_computed_columns(
        sequences, "ids array<int>", pad_sequences, concatenated_ids
    )
    return padded.select(
        "sequence_id", "n_tokens", col("pieces.offset").alias("offsets"), "ids"
    )


def _pack_partition(
    encoder: Broadcast,
    end_id: int,
    limits: PackingLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    packer = BestFitPacker(limits, 0, TaskContext.get().partitionId())
    for batch in split_batches(batches, "text"):
        encoded = encoder.value.encode(batch["text"])
        lengths = list_lengths(encoded)
        ids = np.insert(
            encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
            lengths_to_bounds(lengths)[1:],
            end_id,
        )
        for doc_id, id_bytes in zip(
            batch["doc_id"].to_pylist(),
            to_binary_array(ids, lengths_to_bounds(lengths + 1)).to_pylist(),
        ):
            packer.place(
                Piece(doc_id, 0, len(id_bytes) // _TOKEN_ID_DTYPE.itemsize, id_bytes)
            )
        yield from packer.drain()
    packer.close(final=False)
    yield from packer.drain()


def _merge_windows(
    limits: PackingLimits, level: int, final: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (row for batch in split_batches(batches, "ids") for row in batch.to_pylist())
    for group, group_rows in groupby(rows, itemgetter("group")):
        packer = BestFitPacker(limits, level, group)
        for count, row in enumerate(group_rows, 1):
            packer.place(Piece(*(row[name] for name in Piece._fields)))
            if count % 256 == 0:
                yield from packer.drain()
        packer.close(final)
        yield from packer.drain()
