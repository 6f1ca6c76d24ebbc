"""Cleaning, tokenising and pattern extraction for free-form and manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

from tallymill.functions.values import MONEY, ColumnOrName, column

LETTER_PATTERN = r"\p{L}"

# A number with at most one decimal place, followed by the stem of "minutes" or "hours" in English or Russian.
DURATION_PATTERN = r"(?<![0-9])([0-9]{1,3}(?:[.,][0-9])?) ?(min|мин|hour|час)"
HOUR_STEMS = ("hour", "час")

# Formatting characters to strip (space, no-break space, rouble sign), and the amount itself.
AMOUNT_FORMATTING_PATTERN = "[ \N{NO-BREAK SPACE}₽]"
AMOUNT_PATTERN = r"\A[0-9]{1,12}(?:[.,][0-9]{1,2})?\z"

# Suffixes that identify a street name in an address.
STREET_SUFFIX_PATTERN = r" (?:street|avenue|lane)\z"


def tokens(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase runs of Unicode letters, in order. Null text yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(f"{LETTER_PATTERN}+"), 0
    )


def clean_text(text: ColumnOrName) -> Column:
    """Join the text's ``tokens`` with single spaces. This operation is idempotent."""
    return array_join(tokens(text), " ")


def has_letters(text: ColumnOrName) -> Column:
    return coalesce(column(text).rlike(LETTER_PATTERN), lit(False))


def word_windows(words: ColumnOrName, width: int) -> Column:
    """Build a sliding window struct ``(w1, ..., w<width>)`` starting at each word, null-padded at the end."""
    size = F.size(words)
    return arrays_zip(
        *[F.slice(words, n, size).alias(f"w{n}") for n in range(1, width + 1)]
    )


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse runs of ASCII whitespace to one space and trim."""
    return trim(regexp_replace(text, r"\s{2,}|[^\S ]", " "))


def fold(text: ColumnOrName) -> Column:
    """Lowercase text and normalise whitespace so that manually entered names can be compared."""
    return normalise_whitespace(lower(text))


def extract_durations(text: ColumnOrName) -> Column:
    """Extract durations such as ``30 min`` or ``1,5 час``, in order of appearance."""
    return regexp_extract_all(lower(text), lit(DURATION_PATTERN), 0)


def duration_minutes(mention: ColumnOrName) -> Column:
    """Convert a duration returned by ``extract_durations`` to minutes."""
    number = translate(regexp_extract(mention, DURATION_PATTERN, 1), ",", ".").cast(
        "decimal(4,1)"
    )
    in_hours = regexp_extract(mention, DURATION_PATTERN, 2).isin(*HOUR_STEMS)
    return (number * when(in_hours, 60).otherwise(1)).cast("decimal(7,1)")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a manually entered amount such as ``1 200,50 ₽``, returning null if it is invalid."""
    stripped = regexp_replace(text, AMOUNT_FORMATTING_PATTERN, "")
    return when(
        stripped.rlike(AMOUNT_PATTERN), translate(stripped, ",", ".").try_cast(MONEY)
    )


def extract_street(address: ColumnOrName) -> Column:
    """Extract the first comma-separated address part with a street suffix, normalised by ``fold``."""
    parts = split(fold(address), " ?, ?")
    return get(F.filter(parts, lambda part: part.rlike(STREET_SUFFIX_PATTERN)), 0)
