"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling (Bavarian et al., 2022).

Each text is split at two token boundaries into prefix, middle and suffix, and the middle is moved to the end. A token
is a run of ASCII letters, or any other single character. All boundaries in a batch of texts are stored in one learned
``RankIndex``, which maps the sampled token indices to exact character offsets. Python returns only these numbers, and
Spark assembles the output text. No shuffle is required.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import permutations, product
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from larder.functions.numbers import as_column
from larder.llm.arrays import lengths_to_bounds, flatten_bytes
from larder.llm.batches import (
    Columns,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
)
from larder.llm.rank_index import RankIndex

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
# Token boundaries are extracted and indexed in chunks of this many characters, regardless of text length.
_CHUNK_CHARS = 1 << 17


class FimSentinels(NamedTuple):
    """The sentinel markers that precede the three segments of a FIM-transformed text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise ``ValueError`` for nested or overlapping markers, which would be ambiguous next to segment text."""
        is_nested = any(inner in outer for inner, outer in permutations(self, 2))
        overlaps = any(
            left.endswith(right[:n])
            for left, right in product(self, self)
            for n in range(1, len(right))
        )
        if is_nested or overlaps:
            raise ValueError(
                f"The markers {tuple(self)} must neither contain nor overlap one another"
            )


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
    markers: FimSentinels = FimSentinels(),
) -> DataFrame:
    """Apply FIM to each text, adding ``form``, ``output``, ``n_tokens``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle, each preceded by its marker), ``spm`` (suffix first) or ``plain``
    (unchanged text, with null lengths). The first four 32-bit words of the SHA-256 of ``seed:key`` determine the two
    split points, whether to rearrange, and the segment order. Equal split points give an empty middle, duplicate rows
    get identical results, and changing the seed resamples for a new epoch.

    Null texts are treated as empty. Empty texts, texts containing a marker and rows with a null key stay ``plain``.
    Texts are never truncated. Existing columns with the output names are overwritten, and all others are preserved.
    Empty input returns an empty DataFrame.
    """
    markers.check()
    content_col = temp_column_name()
    digest_col = temp_column_name()
    content = col(content_col)
    draws = [
        conv(substring(digest_col, 1 + 8 * word, 8), 16, 10).cast("long")
        for word in range(4)
    ]
    has_marker = reduce(or_, [content.contains(marker) for marker in markers])
    is_rearranged = (
        (content != "") & ~has_marker & (draws[2] % 100 < rearranged_percent)
    )
    segment_order = when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(
        PREFIX_FIRST
    )

    seeded_key = concat(lit(f"{seed}:"), col(key).cast("string"))
    with_digest = docs.withColumns(
        {content_col: sanitize_text(text), digest_col: sha2(seeded_key, 256)}
    )
    schema = "n_tokens long, prefix_chars long, middle_chars long"
    with_splits = with_computed_columns(
        with_digest,
        schema,
        place_cuts,
        content,
        zeroifnull(draws[0]),
        zeroifnull(draws[1]),
    )

    prefix_chars = col("prefix_chars").cast("int")
    middle_chars = col("middle_chars").cast("int")
    prefix = [lit(markers.prefix), substr(content, lit(1), prefix_chars)]
    middle = [lit(markers.middle), substr(content, prefix_chars + 1, middle_chars)]
    suffix = [lit(markers.suffix), substr(content, prefix_chars + middle_chars + 1)]
    output = (
        when(col("form") == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
        .when(col("form") == SUFFIX_FIRST, concat(*suffix, *prefix, *middle))
        .otherwise(content)
    )
    lengths = {
        name: when(col("form") != PLAIN, col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    with_form = with_splits.withColumn(
        "form", when(is_rearranged, segment_order).otherwise(PLAIN)
    )
    return with_form.withColumns({"output": output, **lengths}).drop(
        content_col, digest_col
    )


def restore_original_text(
    output: Column | str = "output",
    form: Column | str = "form",
    markers: FimSentinels = FimSentinels(),
) -> Column:
    """Reconstruct the original text from the FIM ``output`` and its ``form``."""
    output, form = as_column(output), as_column(form)

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(output, end_marker, 1), start_marker, -1)

    prefix, suffix, middle = markers
    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == PREFIX_FIRST,
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def place_cuts(
    texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
) -> Columns:
    """Return each text's token count and its prefix and middle lengths in characters, given two random draws."""
    content, _ = flatten_bytes(texts)
    bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())
    index = RankIndex.fit(token_boundaries(content[content & 0xC0 != 0x80], bounds))
    start_ranks = index.ranks(bounds)
    token_counts = np.diff(start_ranks)
    split_points = np.stack([first_draws.to_numpy(), second_draws.to_numpy()]) % (
        token_counts + 1
    )
    middle_start, middle_end = index.offsets(
        start_ranks[:-1] + np.sort(split_points, axis=0)
    )
    return [token_counts, middle_start - bounds[:-1], middle_end - middle_start]


def token_boundaries(
    lead_bytes: np.ndarray, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield token start offsets and the final end offset in chunks, given the first UTF-8 byte of each character."""
    is_letter = (lead_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.ones(len(lead_bytes) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[:-1] & is_letter[1:])
    is_boundary[bounds] = True
    for start in range(0, len(is_boundary), _CHUNK_CHARS):
        yield start + np.flatnonzero(is_boundary[start : start + _CHUNK_CHARS])
