"""Exact arithmetic for money and counts, deterministic random numbers and distinct-count sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of about 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` for a column name or expression."""
    return col(column) if isinstance(column, str) else column


def is_finite(number: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(number) < float("inf")


def to_money_decimal(amount: Column | str) -> Column:
    """Cast the amount to a decimal rounded half up to the cent, so that sums do not depend on row order.

    NaN, infinities and amounts of 10^26 or more are not valid prices and return null.
    """
    return when(is_finite(amount), as_column(amount).try_cast("decimal(28,2)"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the final step of a report computed with exact decimals."""
    return df.withColumns(
        {
            name: col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype[:7] == "decimal"
        }
    )


def round_to_long(number: Column | str) -> Column:
    """Round to the nearest long, with ties away from zero and null on overflow. A plain cast would truncate."""
    return F.round(number).try_cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two non-negative integers, rounded half up exactly, or null if ``denominator`` is 0."""
    return when(
        denominator > 0, integer_divide(2 * numerator + denominator, 2 * denominator)
    )


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *key_cols), 11) / float(
        1 << 53
    )


def hll_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)
