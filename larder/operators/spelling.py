"""Fuzzy name matching by edit distance, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substring,
    when,
)

from larder.functions.numbers import integer_divide


def find_fuzzy_matches(
    queries: DataFrame,
    reference: DataFrame,
    text_col: str,
    name_col: str,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join each ``text_col`` value to the ``name_col`` values within ``max_edits`` edits, adding ``edit_distance``.

    Only rows with equal ``blocking_keys`` are compared. The result may contain duplicate pairs.

    Each name is split into ``max_edits + 1`` segments, so at least one appears unchanged in a matching query,
    shifted by at most the number of edits before it. Candidates are found by an equi-join on those segments.
    """
    num_segments = max_edits + 1

    def extract_segment(column: str, shift: Column | int) -> Column:
        start = integer_divide(col("_length") * col("_index"), num_segments)
        end = integer_divide(col("_length") * (col("_index") + 1), num_segments)
        return when(
            start + shift >= 0,
            substring(column, (start + shift + 1).cast("int"), end - start),
        )

    segments = reference.withColumn("_length", length(name_col)).withColumn(
        "_index", explode(lit(list(range(num_segments))))
    )
    # A shift costs that many edits before the segment; the remaining length difference costs edits after it.
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        struct(
            lit(length_diff).alias("_growth"),
            lit(index).alias("_index"),
            lit(shift).alias("_shift"),
        )
        for length_diff in offsets
        for index in range(num_segments)
        for shift in offsets
        if abs(shift) + abs(length_diff - shift) <= max_edits
    ]
    probes = queries.select("*", inline(array(*alignments))).withColumn(
        "_length", length(text_col) - col("_growth")
    )
    return (
        probes.withColumn("_piece", extract_segment(text_col, col("_shift")))
        .join(
            segments.withColumn("_piece", extract_segment(name_col, 0)),
            [*blocking_keys, "_length", "_index", "_piece"],
        )
        .withColumn("edit_distance", levenshtein(text_col, name_col))
        .filter(col("edit_distance") <= max_edits)
        .drop("_length", "_index", "_piece", "_growth", "_shift")
    )
