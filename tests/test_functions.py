"""Test column expressions against hand-computed results. All text and HTML inputs are synthetic."""

import random
import re
import time
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, transform

from tallymill.functions import html, periods, text
from tallymill.operators.reshape import create_small_dataframe


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def string_literal(value):
    return lit(value).cast("string")


@pytest.mark.parametrize(
    "body, expected",
    [
        (None, []),
        ("12 🙂", []),
        ("Don't ÜBER-work, СПИТЕ 8h!", ["don", "t", "über", "work", "спите", "h"]),
        ("cafe\N{COMBINING ACUTE ACCENT}s", ["cafe", "s"]),
    ],
)
def test_tokens(value_of, body, expected):
    assert value_of(text.tokens(string_literal(body))) == expected


@pytest.mark.parametrize(
    "body, minutes",
    [
        ("10-15 min", ["15"]),
        ("1,5 ЧАСА и 20мин", ["90", "20"]),
        ("2024 hours", []),
        ("5  minutes", []),
        ("999.9 hours", ["59994"]),
    ],
)
def test_extract_durations_in_minutes(value_of, body, minutes):
    minutes_col = transform(
        text.extract_durations(string_literal(body)), text.duration_minutes
    )
    assert value_of(minutes_col) == [Decimal(m) for m in minutes]


@pytest.mark.parametrize(
    "typed, amount",
    [
        ("1\N{NO-BREAK SPACE}200,5 ₽", Decimal("1200.50")),
        ("1,234", None),
        ("7\n", None),
        ("", None),
    ],
)
def test_parse_amount(value_of, typed, amount):
    assert value_of(text.parse_amount(string_literal(typed))) == amount


@pytest.mark.parametrize(
    "address, street",
    [
        ("1, Town,  OAK\tLane , Elm Street", "oak lane"),
        ("Town, Street, 5", None),
        (None, None),
    ],
)
def test_extract_street(value_of, address, street):
    assert value_of(text.extract_street(string_literal(address))) == street


def test_extract_html_title_links_and_visible_text(value_of):
    page = (
        "<!-- <title>old</title> --><TITLE>A &amp;lt; B</TITLE><script>'<a href=\"no\">'</script>"
        '<A id=x HREF="/1">one</A><a data-href="no">two&nbsp;</a><title>later</title>'
    )
    cleaned = html.strip_hidden_content(string_literal(page))
    assert value_of(html.title(cleaned)) == "A &lt; B"
    assert value_of(html.links(cleaned)) == ["/1"]
    assert value_of(html.visible_text(cleaned)) == "one two&nbsp; later"


def parse_pages(spark, pages):
    df = (
        create_small_dataframe(spark, zip(pages), "page string")
        .repartition(1)
        .withColumn("shown", html.strip_hidden_content("page"))
    )
    columns = [
        extract("shown") for extract in (html.title, html.links, html.visible_text)
    ]
    return {
        row[0]: row[1:]
        for row in df.select(
            "*", *columns, html.extract_element_texts("page", "<b>", "</b>")
        ).collect()
    }


def test_malformed_html_parsing_matches_reference_regexes(spark):
    def reference_parse(page):
        cleaned = re.sub(
            r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>", " ", page
        )
        title_pattern = re.compile(r"(?is)<title(?=[\s/>])[^>]*>(.*?)</title\s*>")
        return (
            cleaned,
            (title_match := title_pattern.search(cleaned))
            and " ".join(title_match[1].split()),
            re.findall(r'(?i)<a(?=\s)[^>]*?\shref\s*=\s*"([^"]*)"', cleaned),
            " ".join(
                re.sub("<[^>]*>", " ", title_pattern.sub(" ", cleaned, 1)).split()
            ),
            [
                " ".join(re.sub("<[^>]*>", "", x).lower().split())
                for x in re.findall("(?s)<b>(.*?)</b>", page)
            ],
        )

    fragments = '<!--|-->|<script|</SCRIPT >|<style>|</style>|<title|</title>|<a|<b>|</b>| href="|"|<|>|-| |\n|\0|x'
    rng = random.Random(0)
    pages = ["".join(rng.choices(fragments.split("|"), k=25)) for _ in range(5000)]
    assert parse_pages(spark, pages) == {page: reference_parse(page) for page in pages}


def test_large_unclosed_markup_is_fully_parsed_within_time_limit(spark):
    opening_tags = ["<!--", "<script>", "<style ", "<title>", "<a ", "<b>"]
    pages = [
        f"<!-- old -->{tag * (2**20 // len(tag))}</style>end" for tag in opening_tags
    ]
    start_time = time.monotonic()
    results = parse_pages(spark, [*pages, "<" * 2**20])
    assert time.monotonic() - start_time < 60
    assert all(
        results[page] == (f" {page[12:]}", None, [], "end", []) for page in pages
    )
    assert results["<" * 2**20][3] == "<" * 2**20


def test_extract_query_parameter_uses_first_occurrence_even_if_empty(value_of):
    def extract_campaign(url):
        return value_of(
            html.extract_query_parameter(string_literal(url), "utm_campaign")
        )

    assert extract_campaign("/?a=1&utm_campaign=A%20b#top") == "A%20b"
    assert extract_campaign("/?utm_campaign=&utm_campaign=second") is None


@pytest.mark.parametrize("grain, borders", [("day", 1), ("week", 0), ("month", 1)])
def test_periods_between_counts_boundaries_not_elapsed_time(value_of, grain, borders):
    start = periods.moment("2024-01-31 23:59:59.999999")
    end = periods.moment("2024-02-01")
    assert value_of(periods.periods_between(start, end, grain)) == borders


def test_seconds_between_ignores_dst_transition(value_of):
    start = periods.moment("2024-03-10 01:30")
    end = periods.moment("2024-03-10 03:30:00.000001")
    assert value_of(periods.seconds_between(start, end)) == Decimal("7200.000001")


def test_month_arithmetic():
    assert periods.next_month(periods.parse_month("2023-12")) == date(2024, 1, 1)


@pytest.mark.parametrize("month", ["2024-13", "2024-3", "2024-03-01", "March", ""])
def test_invalid_months_are_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        periods.parse_month(month)
