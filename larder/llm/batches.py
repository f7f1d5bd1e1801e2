"""Helpers for running vectorised code on Spark's Arrow batches, in slices of a few megabytes to bound worker memory."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.arrays import lengths_to_bounds, list_lengths, run_bounds
from larder.session import configure_worker_imports

SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 256

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(column), lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` over an array of strings or token id lists. Rows are never split."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        4 * list_lengths(values)
        if is_list
        else pc.binary_length(values).fill_null(0).to_numpy()
    )
    for start, stop in pairwise(
        run_bounds(lengths_to_bounds(sizes + _ROW_BYTES)[:-1] // target_bytes)
    ):
        yield slice(start, stop)
        # Workers are reused, and Arrow's memory pool would otherwise hold on to its peak allocation.
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices holding about ``target_bytes`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], target_bytes)
    )


def with_computed_columns(
    rows: DataFrame, fields: str, compute: Callable[..., Columns], *inputs: Column
) -> DataFrame:
    """Add the columns declared in the DDL string ``fields``, replacing existing columns with the same names.

    ``compute`` takes one Arrow array per input and returns one array per field. Slices are sized by the first input.
    Only the input columns are serialised to Python.
    """
    configure_worker_imports(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield _to_record_batch(
                    compute(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()

    input_struct = struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    )
    result_col = temp_column_name()
    computed = rows.withColumn(
        result_col, arrow_udf(compute_batches, schema)(input_struct)
    ).drop(*schema.names)
    # With a plain projection, predicate pushdown of a later filter would evaluate the UDF a second time.
    return computed.select("*", inline(array(result_col))).drop(result_col)


def map_batches(
    rows: DataFrame,
    fields: str,
    produce: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``produce`` to each partition's batches. It may yield any number of rows, as one array per field."""
    configure_worker_imports(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in produce(batches)
        ),
        schema,
    )


def map_slices(
    rows: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Like ``map_batches``, but apply a stateless ``compute`` to each slice. Requires a ``text`` column."""
    return map_batches(
        rows, fields, lambda batches: map(compute, split_batches(batches, "text"))
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
