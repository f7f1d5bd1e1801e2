"""Row-level diffs between two versions of a table, treated as multisets.

Most rows are unchanged, so a full shuffle is avoided. Each key hash range is first reduced to a checksum using
map-side aggregation. Only rows in ranges with mismatched checksums are then compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from larder.operators.lookups import lookup_join
from larder.sources.scratch import materialize

# Bounds the size of the broadcast of changed range ids.
MAX_RANGES = 1 << 22
CHANGE_COLUMNS = ["change", "old_copies", "new_copies"]
# Duplicates of a row are generated in chunks of this size.
_COPIES_PER_CHUNK = 10_000


def diff_tables(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], ranges: int = 1 << 16
) -> DataFrame:
    """Return each distinct row whose ``old_copies`` and ``new_copies`` counts differ, with its ``change`` type.

    The type is ``added`` if no old row has the same key, ``removed`` if no new row does, and otherwise ``changed``.
    Keys need not be unique. Null equals null and NaN equals NaN. Columns are matched by name; maps are unsupported.
    More ``ranges`` means fewer unchanged rows are compared; a few times the number of changed keys is enough.
    """
    if conflicting_cols := set(CHANGE_COLUMNS) & {name.lower() for name in old.columns}:
        raise ValueError(
            f"The result needs the column names {sorted(conflicting_cols)} for itself"
        )
    side_filters = {"old_copies": col("sign") < 0, "new_copies": col("sign") > 0}
    counts = materialize(
        rows_in_changed_ranges(old, new, key_cols, ranges)
        .groupBy("row")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in side_filters.items()
            ]
        )
    ).withColumn("key", _key_struct(key_cols))
    differs = col("old_copies") != col("new_copies")
    change = (
        when(F.sum("old_copies") == 0, "added")
        .when(F.sum("new_copies") == 0, "removed")
        .otherwise("changed")
    )
    change_types = (
        counts.groupBy("key")
        .agg(when(bool_or(differs), change).alias("change"))
        .dropna(subset="change")
    )
    return lookup_join(counts.filter(differs), change_types, "key").select(
        "row.*", *CHANGE_COLUMNS
    )


def rows_in_changed_ranges(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], ranges: int
) -> DataFrame:
    """Return each ``row`` in ranges with mismatched checksums, with ``sign`` -1 for old rows and 1 for new rows.

    A checksum is the row count and the sums of two 64-bit hashes, so it is order-independent and counts duplicates.
    """
    if not 1 <= ranges <= MAX_RANGES:
        raise ValueError(f"ranges must lie between 1 and {MAX_RANGES}")
    before, after = (
        df.select(struct("*"), lit(sign)).toDF("row", "sign")
        for df, sign in ((old, -1), (new, 1))
    )
    combined = before.unionByName(after).withColumn(
        "range", pmod(xxhash64(_key_struct(key_cols)), lit(ranges))
    )

    # Spark's hash functions skip nulls, so hash the null positions too.
    values = [col("row")[field.name] for field in old.schema]
    nulls = [
        isnull(v) if isinstance(f.dataType, AtomicType) else to_json(v)
        for f, v in zip(old.schema, values)
    ]
    hashes = [
        xxhash64(lit(seed), *values, *map(isnull, nulls), *nulls).cast("decimal(19,0)")
        for seed in (1, 2)
    ]
    mismatches = [F.sum(col("sign") * term) != 0 for term in (lit(1), *hashes)]
    changed_ranges = (
        combined.groupBy("range")
        .agg(greatest(*mismatches).alias("differs"))
        .filter("differs")
    )
    return combined.join(
        broadcast(materialize(changed_ranges.select("range"))), "range", "left_semi"
    ).drop("range")


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconstruct the new table by applying the output of ``diff_tables`` to the old one."""
    old_rows = old.select(struct("*").alias("row"))
    changed = changes.select(
        struct(*[changes[f"`{name}`"] for name in old.columns]).alias("row"),
        "new_copies",
    )
    chunks = explode(
        sequence(col("new_copies"), lit(1), lit(-_COPIES_PER_CHUNK))
    ).alias("left")
    copies = explode(
        array_repeat("row", least("left", lit(_COPIES_PER_CHUNK)).cast("int"))
    ).alias("row")
    inserts = (
        changed.filter("new_copies > 0")
        .select("row", chunks)
        .hint("rebalance")
        .select(copies)
    )
    return (
        lookup_join(old_rows, changed.select("row"), "row", "left_anti")
        .union(inserts)
        .select("row.*")
    )


def _key_struct(key_cols: Sequence[str]) -> Column:
    return struct(*[col("row")[name].alias(name) for name in key_cols])
