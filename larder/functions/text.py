"""Normalisation of manually entered text. Trimming strips spaces only, never tabs or other whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    upper,
)

# Word delimiters other than the space: ASCII whitespace and all ASCII
# punctuation except the apostrophe, the backtick and the equals sign.
WORD_BREAK = r"""[\t\n\x0B\f\r!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~]"""


def title_case(text: Column | str) -> Column:
    """Lower-case the text and capitalise each word: ``winston-SALEM`` gives ``Winston-Salem``.

    Spark's ``initcap`` starts words after spaces only, so every other break borrows a space for the call.
    """
    padded = regexp_replace(lower(text), f"({WORD_BREAK})", "$1 ")
    return regexp_replace(initcap(padded), f"({WORD_BREAK}) ", "$1")


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase the text, for comparisons that ignore case and surrounding spaces."""
    return upper(trim(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_quotes(text: Column | str) -> Column:
    """Remove all leading and trailing double quotes."""
    return btrim(text, lit('"'))


def remove_quotes(text: Column | str) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'), lit(""))


def words(text: Column | str) -> Column:
    """Tokenize the text into case-folded words of letters, digits and non-leading hyphens."""
    # Uppercasing first makes spellings such as U+00DF and SS equal. The trim stops Catalyst from optimising it away.
    case_folded = lower(trim(upper(text)))
    return regexp_extract_all(
        case_folded, lit(r"[\p{L}\p{M}\p{N}][\p{L}\p{M}\p{N}-]*"), 0
    )
