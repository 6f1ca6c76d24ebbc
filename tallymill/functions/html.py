"""Regex-based parsing of URLs and stored HTML that tolerates truncated and malformed pages.

Searching for a closing delimiter from each of many unclosed opening tags takes quadratic time.
Every pattern here skips such tags in a single pass, so parsing is linear for any page.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

from tallymill.functions.text import fold, normalise_whitespace
from tallymill.functions.values import ColumnOrName, column

# Matches a tag, or captures the rest of the page if no closing ">" remains.
TAG_PATTERN = r"<[^>]*+>|(<[^>]*+)"
HIDDEN_CONTENT_PATTERN = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*+>"
# Captures the text before the first title element, then its content. If it is unclosed, so are all later ones.
TITLE_PATTERN = r"(?is)\A(?>(.*?)<title(?=[\s/>]))[^>]*+>(.*?)</title\s*+>"
# Captures an anchor's href with its opening quote; the group is empty for an anchor without one.
LINK_PATTERN = r'(?i)<a(?=\s)(?:[^>]*?\shref\s*+=\s*+("[^"]*+)"|[^>]*+)'

# Maps each hidden element's opening pattern (after "<") to the page prefix in which it can still be closed.
_OPENING_TAG_PATTERNS = {
    "!--": r".*(?=-->)",
    r"script[\s/>]": r".*>(?=[^>]*?</script\s*+>)",
    r"style[\s/>]": r".*>(?=[^>]*?</style\s*+>)",
}

# Named entities and their characters. "amp" comes last so that nothing is decoded twice.
ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "copy": "©", "middot": "·", "amp": "&"}


def _extract_first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null, not an empty string, if there is no match."""
    return when(column(text).rlike(pattern), regexp_extract(text, pattern, group))


def _clean_text(text: Column) -> Column:
    for name, character in ENTITIES.items():
        text = replace(text, lit(f"&{name};"), lit(character))
    return normalise_whitespace(text)


def host(url: ColumnOrName) -> Column:
    return lower(_extract_first_match(url, r"://([^/?#:]*)"))


def extract_query_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract a query parameter's first value without decoding it; null if it is absent or empty."""
    return nullif(regexp_extract(url, rf"[?&]{re.escape(name)}=([^&#]*)", 1), lit(""))


def strip_hidden_content(html: ColumnOrName) -> Column:
    """Replace comments, scripts and styles with a space. Apply before ``title``, ``links`` and ``visible_text``."""
    # Mask unclosed opening tags by inserting a NUL after "<". Escape existing NULs there by doubling them.
    masked = replace(column(html), lit("<\0"), lit("<\0\0"))
    for opening_pattern, closable_prefix in _OPENING_TAG_PATTERNS.items():
        unclosed_pattern = rf"(?is)\G(?:\A{closable_prefix})?+.*?<(?={opening_pattern})"
        masked = regexp_replace(masked, unclosed_pattern, "$0\0")
    return replace(
        regexp_replace(masked, HIDDEN_CONTENT_PATTERN, " "), lit("<\0"), lit("<")
    )


def title(html: ColumnOrName) -> Column:
    return _clean_text(_extract_first_match(html, TITLE_PATTERN, group=2))


def links(html: ColumnOrName) -> Column:
    """Extract the double-quoted href values of all anchors, in document order."""
    quoted_hrefs = array_remove(regexp_extract_all(html, lit(LINK_PATTERN), 1), "")
    return transform(quoted_hrefs, lambda href: substr(href, lit(2)))


def visible_text(html: ColumnOrName) -> Column:
    """Return the page text with the title and tags removed."""
    return _clean_text(
        regexp_replace(regexp_replace(html, TITLE_PATTERN, "$1 "), TAG_PATTERN, "$1 ")
    )


def extract_element_texts(
    html: ColumnOrName, opening_tag: str, closing_tag: str
) -> Column:
    """Extract the text between each literal ``opening_tag`` and the next ``closing_tag``, normalised by ``fold``."""
    pattern = f"(?s){re.escape(opening_tag)}(?:(.*?{re.escape(closing_tag)})|.*)"
    return transform(
        array_remove(regexp_extract_all(html, lit(pattern), 1), ""),
        lambda fragment: fold(
            regexp_replace(substring_index(fragment, closing_tag, 1), TAG_PATTERN, "$1")
        ),
    )
