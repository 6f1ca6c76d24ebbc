"""Detect and redact secrets using known patterns and statistical randomness tests.

Every long string in a key encoding's alphabet is a candidate, and is treated as a secret unless the
tests in ``randomness`` show it to be non-random. A corpus has millions of candidates, and some real
keys fail a test by chance. The Benjamini-Hochberg procedure is therefore applied across the corpus
to bound the expected fraction of random strings among the dismissed candidates. Short strings
give far weaker evidence than long ones, so each length class gets its own threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length

from tallymill.functions.values import ColumnOrName, column
from tallymill.llm.arrays import strings
from tallymill.llm.randomness import infer_encoding, randomness_p_value
from tallymill.llm.runtime import make_importable

# Known secret formats: (regex, minimum length of its last group, or of the match if it has no groups).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{20,})={0,2}"
# Matches that mix base64 and base64url characters are split on "+/", on "_-", and on both sets.
_SUBTOKEN_PATTERNS = tuple(
    re.compile(rf"([A-Za-z0-9{extra_chars}]{{20,}})={{0,2}}")
    for extra_chars in ("_-", "+/", "")
)

FALSE_DISCOVERY_RATE = 0.005
PLACEHOLDER = "[REDACTED]"

# P-values are rounded up to log-scale bins (grades) to keep the histogram small. Grade g is 10 ** (-g / 16).
GRADES_PER_DECADE = 16
MIN_P_VALUE = 1e-20

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index. Few rows match, so prefilter with Arrow's linear-time regex engine."""
    matching_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.binary()), pattern)
    )
    for row, text in zip(matching_rows.to_pylist(), strings(texts.take(matching_rows))):
        for match in re.finditer(pattern, text, re.ASCII):
            yield row, match


def _split_candidate_tokens(match: re.Match) -> Iterator[re.Match]:
    """Yield the match if it has a known encoding, otherwise its distinct long subtokens, outermost first."""
    if infer_encoding(match[1]):
        yield match
        return
    parts = {
        part.span(1): part
        for pattern in _SUBTOKEN_PATTERNS
        for part in pattern.finditer(match.string, *match.span())
    }
    yield from sorted(parts.values(), key=lambda part: (part.start(), -part.end()))


def _find_candidates(texts: pa.Array) -> Iterator[tuple[int, Span, int, int]]:
    """Yield each candidate's row index, span, length class and grade. Length classes are power-of-two buckets."""
    for row, outer_match in _find_matches(texts, CANDIDATE_PATTERN):
        for match in _split_candidate_tokens(outer_match):
            if encoding := infer_encoding(match[1]):
                name, alphabet = encoding
                p_value = max(randomness_p_value(match[1], alphabet), MIN_P_VALUE)
                grade = math.floor(-GRADES_PER_DECADE * math.log10(p_value))
                yield row, Span(name, *match.span()), len(match[1]).bit_length(), grade


def _count_grades(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(
        candidate[2:]
        for batch in batches
        for candidate in _find_candidates(batch["text"])
    )
    if counts:
        length_classes, grades = zip(*counts)
        yield pa.record_batch(
            {
                "length_class": length_classes,
                "grade": grades,
                "n": list(counts.values()),
            }
        )


def benjamini_hochberg_threshold(counts: Mapping[int, int], fdr: float) -> float:
    """Return the lowest significant grade under the Benjamini-Hochberg procedure, or infinity if there is none."""
    total = sum(counts.values())
    cumulative_count = 0
    threshold = math.inf
    for grade in sorted(counts, reverse=True):
        cumulative_count += counts[grade]
        if 10 ** (-grade / GRADES_PER_DECADE) <= fdr * cumulative_count / total:
            threshold = grade
    return threshold


def _redact_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector that dismisses candidates at or above the grade threshold for their length class.

    Its column expressions depend only on the full text, so ids, duplicate rows and other
    columns do not affect them. A null or empty text has no secrets.
    """

    cleared_from: Mapping[int, float]

    @classmethod
    def fit(
        cls, documents: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
    ) -> SecretScanner:
        """Fit the thresholds on all candidates in ``text``. If there are none, the scanner dismisses nothing."""
        make_importable(documents.sparkSession)
        texts_df = documents.select(col("text").cast("string").alias("text"))
        counts_df = texts_df.mapInArrow(
            _count_grades, "length_class bigint, grade bigint, n bigint"
        )
        histograms = defaultdict(dict)
        for length_class, grade, n in (
            counts_df.groupBy("length_class", "grade").sum("n").collect()
        ):
            histograms[length_class][grade] = n
        return cls(
            {
                length_class: benjamini_hochberg_threshold(counts, fdr)
                for length_class, counts in histograms.items()
            }
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans, sorted by start offset and then by ``SECRET_PATTERNS`` order."""
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row, match in _find_matches(texts, pattern):
                if len(match[match.re.groups]) >= min_length:
                    spans_by_row[row].append(Span(kind, *match.span()))
        for row, span, length_class, grade in _find_candidates(texts):
            if grade < self.cleared_from.get(length_class, math.inf):
                spans_by_row[row].append(span)
        return [list(self._without_repeats(spans)) for spans in spans_by_row]

    @staticmethod
    def _without_repeats(spans: Iterable[Span]) -> Iterator[Span]:
        max_end = 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.kind in SECRET_PATTERNS or span.end > max_end:
                yield span
            max_end = max(max_end, span.end)

    def spans(self, text: ColumnOrName) -> Column:
        """Return an array column of spans: ``kind``, ``start`` and exclusive ``end``, in code points.

        ``SECRET_PATTERNS`` matches are always reported, even when they overlap. A random string is
        also reported, with its encoding as the kind, unless one of those matches contains it.
        """

        def find(texts: pa.Array) -> pa.Array:
            return pa.array(self.find(texts), pa.list_(_SPAN_TYPE))

        find_udf = arrow_udf(find, "array<struct<kind:string,start:bigint,end:bigint>>")
        return find_udf(column(text).cast("string"))

    def redacted(self, text: ColumnOrName, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each group of overlapping spans with one ``placeholder``. Return null if the text has no secrets."""

        def redact(texts: pa.Array) -> pa.Array:
            redacted_texts = [
                (
                    _redact_spans(strings(texts[row : row + 1])[0], spans, placeholder)
                    if spans
                    else None
                )
                for row, spans in enumerate(self.find(texts))
            ]
            return pa.array(redacted_texts, pa.string())

        return arrow_udf(redact, "string")(column(text).cast("string"))


def find_secrets(documents: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (see ``SecretScanner.spans``) for every row. No text is shuffled."""
    return documents.select(
        "doc_id", SecretScanner.fit(documents, fdr).spans("text").alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Redact secrets in ``text`` and update ``n_chars`` if present, preserving all rows and columns.

    Rows without secrets, including those with null or empty text, are unchanged.
    """
    redacted = SecretScanner.fit(documents, fdr).redacted("text")
    updates = {"text": redacted, "n_chars": length(redacted)}
    return documents.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in documents.columns
        }
    )
