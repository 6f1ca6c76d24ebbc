# All hosts and list entries are synthetic test data.
import random
from collections import Counter
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from pyspark.sql.functions import lit

from tallymill.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tallymill.operators.reshape import create_small_dataframe
from tests.llm.support import collect_row_counts, add_clashing_columns

CHANGES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"


def day(number):
    return None if number is None else datetime(2024, 3, 1) + timedelta(days=number)


def make_changes_df(spark, rows):
    return add_clashing_columns(
        create_small_dataframe(
            spark, [(*row[:3], *map(day, row[3:])) for row in rows], CHANGES_SCHEMA
        )
    )


def collect_capture_decisions(spark, captures, changes):
    rows = [(i, url, day(fetch_day)) for i, (url, fetch_day) in enumerate(captures)]
    captures_df = create_small_dataframe(
        spark, rows, "at int, url string, fetched_at timestamp_ntz"
    ).withColumn("verdict", lit(0))
    return sorted(
        classify_captures(
            add_clashing_columns(captures_df), make_changes_df(spark, changes)
        ).collect()
    )


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("a", "HTTP://Shop.test/x/", "block", 1),
        ("a", "shop.test/x", "allow", 1),
        ("a", "shop.test/x", "block", 1, 2),
        *[("a", "shop.test/x", "remove", 5)] * 2,
        ("a", "shop.test/x", "allow", 7, 9),
        (None, "shop.test", "block", 3),
        ("a", None, "block", 1),
        ("a", "/x", "block", 1),
        ("a", "b.test", None, 1),
        ("a", "b.test", "block", None),
    ]
    assert sorted(
        collect_row_counts(
            build_validity_intervals(make_changes_df(spark, changes))
        ).elements()
    ) == [
        ("a", "shop.test/x", 1, "block", day(1), day(5)),
        ("a", "shop.test/x", 2, "remove", day(5), day(7)),
        ("a", "shop.test/x", 3, "allow", day(7), day(9)),
        ("unknown", "shop.test", 1, "block", day(3), None),
    ]


def test_verdicts_for_interval_boundaries_and_edge_case_urls(spark):
    cases = [
        ("http://bad.test", 0, "unlisted"),
        *[("http://bad.test", 1, "blocked")] * 2,
        ("http://bad.test", 5, "unlisted"),
        (" HTTPS://good.test:x@WWW.Bad.Test.:8080//a?b#c ", 2, "blocked"),
        ("bad.test:80/docs/intro", 2, "allowed"),
        ("http://bad.test/docsx", 2, "blocked"),
        ("http://notbad.test/bad.test?bad.test", 2, "unlisted"),
        ("http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000, 2, "blocked"),
        ("http://[::1]/", 2, "unlisted"),
        ("http://bad.test", None, "undated"),
        *[(url, 2, "invalid") for url in (None, "", "http:///path", "not a url")],
    ]
    changes = [
        ("a", "bad.test", "block", 1),
        ("a", "bad.test", "remove", 5),
        ("b", "bad.test/docs", "allow", 0),
    ]
    assert [
        row.verdict
        for row in collect_capture_decisions(
            spark, [case[:2] for case in cases], changes
        )
    ] == [c[2] for c in cases]


def test_verdicts_match_change_log_replay(spark, many_partitions, no_broadcasts):
    rng = random.Random(0)

    def generate_address():
        host = rng.choice(
            ["hot.test"] * 4 + ["a.hot.test", "b.a.hot.test", "cold.test", "test"]
        )
        return host + rng.choice(["", "", "/x", "/x/y", "/z"])

    changes = [
        (
            rng.choice("ab"),
            generate_address(),
            rng.choice(ACTIONS),
            effective_day,
            effective_day + rng.choice([2, 99]),
        )
        for effective_day in rng.choices(range(60), k=200)
    ]
    captures = [
        (f"https://{generate_address()}", rng.randrange(-2, 70)) for _ in range(600)
    ]

    def replay_changes(url, fetch_day):
        url_parts = urlsplit(url)
        state = {}
        matching_rules = []
        for list_name, pattern, action, start, end in sorted(
            changes, key=lambda c: (c[3], ACTIONS.index(c[2]), c[4])
        ):
            if start <= fetch_day:
                state[list_name, pattern] = action if fetch_day < end else "remove"
        for (_, pattern), action in state.items():
            host, slash, path = pattern.partition("/")
            matches_url = f".{url_parts.hostname}".endswith(
                f".{host}"
            ) and f"{url_parts.path}/".startswith(f"{slash}{path}/")
            if matches_url and action != "remove":
                matching_rules.append((len(host), len(path), f"{action}ed"))
        return max(matching_rules)[2] if matching_rules else "unlisted"

    assert [
        row.verdict for row in collect_capture_decisions(spark, captures, changes)
    ] == [replay_changes(*capture) for capture in captures]


def test_empty_tables(spark):
    assert Counter(
        row.verdict
        for row in collect_capture_decisions(spark, [("http://a.test", 1)], [])
    ) == {"unlisted": 1}
    assert collect_capture_decisions(spark, [], [("a", "a.test", "block", 1)]) == []
