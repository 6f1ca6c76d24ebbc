"""Statistical tests of whether a string is drawn uniformly at random from its encoding's alphabet."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from statistics import StatisticsError, correlation
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first, with symbols ordered by value.
ALPHABETS = (
    ("base16", digits + "abcdef"),
    ("base16", digits + "ABCDEF"),
    ("base32", ascii_uppercase + "234567"),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_uppercase + ascii_lowercase),
    ("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    ("base64url", ascii_uppercase + ascii_lowercase + digits + "-_"),
)

# The most frequent letters in Latin-script languages.
COMMON_LETTERS = "etaoinsrl"

_MIXED_CHAR_CLASS_PATTERN = re.compile(r"[a-z][A-Z0-9]|[A-Z][0-9]|[0-9][A-Za-z]")


def infer_encoding(token: str) -> tuple[str, str] | None:
    """Return the name and symbols of the smallest alphabet covering ``token``, or None for words and numbers."""
    if not _MIXED_CHAR_CLASS_PATTERN.search(token):
        return None
    symbols = set(token)
    return next(
        (encoding for encoding in ALPHABETS if symbols.issubset(encoding[1])), None
    )


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the upper tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail(
        (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    )


def symbol_uniformity_test(values: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of a chi-squared test that all symbols in the alphabet are equally likely.

    The statistic is linear in the number of equal pairs. Keys are short relative to the alphabet size,
    so the degrees of freedom are fitted to the exact first three cumulants of that count.
    """
    n, p = len(values), 1 / alphabet_size
    equal_pairs = sum(math.comb(count, 2) for count in Counter(values).values())
    mean = math.comb(n, 2) * p
    variance = mean * (1 - p)
    third_cumulant = variance * (1 - 2 * p) + 6 * math.comb(n, 3) * p * p * (1 - p)
    dof = 8 * variance**3 / third_cumulant**2
    return _chi_squared_tail(
        dof + (equal_pairs - mean) * math.sqrt(2 * dof / variance), dof
    )


def _char_class(symbol: str) -> tuple[bool, bool, bool]:
    return symbol.islower(), symbol.isupper(), symbol.lower() in COMMON_LETTERS


def char_class_uniformity_test(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value for symbols grouped by case and letter frequency, which detects identifiers."""
    observed = Counter(map(_char_class, token))
    expected = {
        char_class: len(token) * n / len(alphabet)
        for char_class, n in Counter(map(_char_class, alphabet)).items()
    }
    statistic = sum(
        (observed[char_class] - mean) ** 2 / mean
        for char_class, mean in expected.items()
    )
    return _chi_squared_tail(statistic, len(expected) - 1)


def runs_test(values: Sequence[int], alphabet_size: int) -> float:
    """Return the two-sided p-value for the number of runs in the lower and upper halves of the alphabet."""
    transitions = sum(
        (2 * a < alphabet_size) != (2 * b < alphabet_size) for a, b in pairwise(values)
    )
    n_pairs = len(values) - 1
    return min(
        1.0, 2 * _normal_tail((abs(2 * transitions - n_pairs) - 1) / math.sqrt(n_pairs))
    )


def serial_correlation_test(values: Sequence[int]) -> float:
    """Return the two-sided p-value for lag-1 autocorrelation, using the Fisher transformation."""
    try:
        abs_correlation = abs(correlation(values[:-1], values[1:]))
    except StatisticsError:
        return 0.0
    return (
        2 * _normal_tail(math.atanh(abs_correlation) * math.sqrt(len(values) - 4))
        if abs_correlation < 1
        else 0.0
    )


def randomness_p_value(token: str, alphabet: str) -> float:
    """Return the Bonferroni-corrected p-value across all tests. A small value indicates a non-random token."""
    values = [alphabet.index(symbol) for symbol in token]
    p_values = (
        symbol_uniformity_test(values, len(alphabet)),
        char_class_uniformity_test(token, alphabet),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values),
    )
    return min(1.0, len(p_values) * min(p_values))
