"""Small synthetic input tables full of edge-case rows.

Values are sampled from tiny ranges, so that ties, duplicates, nulls, empty groups and period
boundaries are common. The tables satisfy only the constraints of the real ones: keys are never
null, and duplicate rows are identical in every column.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

MICROSECOND = timedelta(microseconds=1)
MONTHS = [datetime(2023, m, 1) for m in (8, 9, 11, 12)] + [
    datetime(2024, m, 1) for m in range(1, 6)
]
CHANNELS = ["search", "search", "Search", "video", "unknown", "", None]
DEVICES = ["desktop", "mobile", "desktop", "mobile", "Mobile", "tablet", None]
EDGE_CASE_AMOUNTS = [None, 0, 0.1, 0.1, 10, 10, 250.55, -5, 9_999_999_999.99]
EDGE_CASE_URLS = [
    None,
    "https://shop.example/",
    "https://shop.example/?utm_campaign=spring",
    "https://shop.example/?a=1&utm_campaign=Spring#top",
    "https://shop.example/?utm_campaign=&utm_campaign=spring",
    "https://shop.example/?xutm_campaign=no&utm_campaign=a%20b&utm_campaign=spring",
]
EDGE_CASE_PLAN_VALUES = [
    None,
    "",
    "tbd",
    "1200",
    "1 200,50",
    "1\N{NO-BREAK SPACE}200 ₽",
    "0",
    "12.",
    "1,234",
    "-5",
    "7\n",
    "999999999999.99",
    "1000000000000",
    "١٢",
    "#REF!",
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    "Town, Oak Street, 1",
    " TOWN,  oak\tstreet ,1",
    "Town, Elm Avenue, Oak Street",
    "Town, street, 5",
    "Ash Lane",
    "Town, Oak Street 5",
    "12345, Town, Жёлтая Street\n",
]
EDGE_CASE_GUIDE_PAGES = [
    None,
    "<h1>Oak Street</h1>",
    '<h1>Oak Street</h1><li class="district">North</li><li class="district">NORTH </li>',
    '<h1><b>OAK</b>\n street</h1><li class="district"> </li><li class="district">East</li>',
    '<h1>Elm Avenue</h1><li class="district"><a href="/">We</a>st</li><li class="district">Ö</li>',
    '<h1></h1><h1>Ash Lane</h1><li class="district">South</li>',
    '<h1>Ash Lane</h1><li class="districts">All</li><li class="district">cut off',
    '<h1>жёлтая street</h1><li class="district">unknown</li>',
]
EDGE_CASE_WEB_PAGES = [
    (None, None),
    ("no scheme", ""),
    (
        "HTTP://Example.ORG:80/a",
        "<TITLE lang=en> A &amp;lt; B\n</TITLE><title>second</title>&nbsp;",
    ),
    (
        "https://?q",
        "<!-- <title>no</title> --><script>'<!--'</script>shown<!-- never closed",
    ),
    (
        "ftp://a.example#x://b",
        '<A class="c" HREF="/1">x</A><a data-href="no"><abbr href="no">',
    ),
    (
        "https://b.example",
        "<title></title><a href='no'>y</a><a\nhref=\"\">&copy;</a>1 < 2",
    ),
    ("https://c.example/", "<title>open<style>p{}</style><script>var a = 1"),
]
EDGE_CASE_WORDS = (
    "the The cats cat saw SAW sleep Slept transport sport walked can hobby don't über "
    "и спать Спорт кошки стали ёж 10-15 min 1,5 часа 2024 hours 30мин 7.25 <b> 🙂 "
    "cafe\N{COMBINING ACUTE ACCENT} \N{MATHEMATICAL BOLD SMALL A} \N{FULLWIDTH LATIN SMALL LETTER A}"
).split()
EDGE_CASE_WORD_FORMS = [
    ("the", "en", "the", True),
    ("cats", "en", "cat", False),
    ("cats", "en", "cat", False),
    ("saw", "en", "see", False),
    ("saw", "en", "saw", False),
    ("can", "en", "can", False),
    ("can", "en", "can", True),
    ("walked", "en", "walk", False),
    ("Slept", "en", "sleep", False),
    ("и", "ru", "и", True),
    ("the", "ru", "tea", False),
    ("кошки", "ru", "кошка", False),
    ("стали", "ru", "стать", False),
    ("стали", "ru", "сталь", False),
]


class _RandomValueGenerator(Random):
    def moment(self) -> datetime:
        """Return a timestamp at the start or end of a month, or within one; DST starts on 10 March."""
        offsets = [
            timedelta(0),
            -MICROSECOND,
            timedelta(days=9, hours=2.5),
            timedelta(days=1),
        ]
        return self.choice(MONTHS) + self.choice(
            [*offsets, timedelta(seconds=self.randrange(10**6))]
        )

    def delay(self) -> timedelta:
        days = timedelta(days=self.choice([0, 0, 0, 1, 7, 45, -40]))
        return days + self.choice([timedelta(0), MICROSECOND])

    def person(self, num_users: int) -> int | None:
        return self.choice(
            [None, 7, 7, *[self.randrange(-5, num_users) for _ in range(7)]]
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def visit(self, visit_id: int, num_users: int) -> tuple:
        start = self.moment()
        seconds = self.choice(
            [None, -0.5, 0, 59.999999, 60, 60, 3600, 200_000, self.randrange(4000)]
        )
        end = None if seconds is None else start + timedelta(seconds=seconds)
        source = (
            self.choice(CHANNELS),
            self.choice(DEVICES),
            self.choice(EDGE_CASE_URLS),
        )
        return (
            visit_id,
            self.person(num_users),
            start,
            end,
            *source,
            start + self.delay(),
        )

    def revision(self, order_id: int, revision_number: int, num_users: int) -> tuple:
        status = self.choice(["paid", "paid", "paid", "paid", "PAID", "refunded", None])
        product = self.randrange(5), self.choice(["books", "toys", "unknown", None])
        ordered_at = self.moment()
        return (
            order_id,
            revision_number,
            self.person(num_users),
            *product,
            ordered_at,
            status,
            self.choice(EDGE_CASE_AMOUNTS),
            self.moment(),
        )

    def test_event(self, event_id: int, num_users: int) -> tuple:
        test_id = self.choice([1] * 20 + [2] * 8 + [3, 4, -900])
        visitor_id = self.randrange(num_users)
        arm = self.choice(["AB"[visitor_id % 2]] * 16 + ["A", "a", "holdout", None])
        event_time = MONTHS[0] + timedelta(
            days=self.choice([0, 1, 5, 6]), hours=self.choice([0, 23])
        )
        event_type = self.choice(["visit", "visit", "cart", "order"])
        return (
            event_id,
            test_id,
            visitor_id,
            arm,
            self.choice(DEVICES),
            event_time,
            event_type,
            self.choice(EDGE_CASE_AMOUNTS),
        )

    def receipt(self, num_users: int) -> list[tuple]:
        shop = self.choice(["main"] * 5 + ["mall", "mall", "ALL", "", ' a,"b"\n'])
        receipt_id = self.randrange(num_users)
        header = (self.moment(), shop, self.person(num_users))
        is_member = self.random() < 0.4
        return [
            (
                receipt_id,
                self.randrange(3),
                *header,
                is_member,
                self.randrange(2),
                self.choice(["tools", "", None]),
                self.choice([None, -1, 0, 1, 1, 1, 2, 1_000_000]),
                self.choice([None, 0, -1, 0.1, 0.1, 0.1, 25, 99_999_999.99]),
            )
            for _ in range(self.randrange(1, 5))
        ]

    def outlet(self, outlet_id: int) -> tuple:
        name = self.choice(
            [
                None,
                "",
                "Moon",
                " MOON ",
                "moon\N{NO-BREAK SPACE}",
                f"Ёж  {outlet_id % 13}",
            ]
        )
        outlet_type = self.choice(
            ["cafe"] * 5 + ["bar", "unknown", None, f"rare {outlet_id}"]
        )
        seats = self.choice([None, 0, 20, 20, 21, 35, 2_000_000_000, -1])
        metrics = self.choice([None, 0, 100.01, 300]), self.choice([None, 1, 4.5])
        return (
            outlet_id,
            name,
            outlet_type,
            self.flag(),
            self.choice(EDGE_CASE_ADDRESSES),
            seats,
            *metrics,
        )

    def subscriber(self, subscriber_id: int) -> tuple:
        tariff = self.choice(
            ["basic", "basic", "plus", "Plus", "it's", "", None, f"own {subscriber_id}"]
        )
        age = self.choice([None, 20, 30, 124])
        tenure = self.randrange(6)
        visits = self.choice([None, 0, 1, 2.5]), self.choice([None, 0, 0.3, 0.75, 1])
        return (
            subscriber_id,
            tariff,
            self.flag(),
            True,
            age,
            tenure,
            12,
            None,
            *visits,
            0.1,
            self.flag(),
        )

    def post(self, post_id: int) -> tuple:
        separator = self.choice([" ", " ", ", ", '\r\n"', "\N{NO-BREAK SPACE}"])
        text = separator.join(
            self.choices(EDGE_CASE_WORDS, k=self.choice([1, 2, 8, 30, 30]))
        )
        body = self.choice(
            [None, "", "1 🙂", "cats saw the sport ёж, cats saw", text, text, text]
        )
        return (
            post_id,
            self.moment(),
            self.choice(["en", "en", "ru", "EN", "a/b", ""]),
            body,
        )

    def flag(self) -> bool | None:
        return self.choice([True, True, False, False, None])


def generate_edge_case_tables(seed: int = 1, size: int = 120) -> dict[str, list[tuple]]:
    """Generate roughly ``size`` rows for each input table."""
    rng = _RandomValueGenerator(seed)
    ids = range(-size // 10, size - size // 10)
    num_users = size // 3 + 1
    choice = rng.choice
    posts = [rng.post(n) for n in ids]
    return {
        "visits": rng.with_copies([rng.visit(n, num_users) for n in ids]),
        "web_orders": rng.with_copies(
            [
                rng.revision(n, r, num_users)
                for n in ids
                for r in range(choice([1, 1, 2, 3]))
            ]
        ),
        "ad_costs": rng.with_copies(
            [
                (
                    choice(["spring", "", "idle"]),
                    rng.moment().date(),
                    choice([*CHANNELS, "print"]),
                    spend,
                )
                for spend in rng.choices([None, 0, 0.1, 10, -10, 4000], k=size // 2 + 1)
            ]
        ),
        "report_sheet": rng.with_copies(
            [
                (
                    choice([None, 0, 1, 2, 9]),
                    choice([None, *[rng.moment().date()] * 5]),
                    choice([None, 3]),
                    choice(EDGE_CASE_AMOUNTS),
                    choice(EDGE_CASE_PLAN_VALUES),
                    choice([None, "", 'a "b"\nc']),
                )
                for _ in ids
            ]
        ),
        "hypotheses": [
            (
                n,
                None,
                choice(["idea", None]),
                *rng.choices([None, 0, 11, *[1, 2, 3, 6, 10] * 5], k=4),
            )
            for n in ids
        ],
        "ab_events": rng.with_copies(
            [rng.test_event(n, num_users) for n in range(2 * size)]
        ),
        "receipt_lines": rng.with_copies(
            [line for _ in ids for line in rng.receipt(num_users)]
        ),
        "eateries": [rng.outlet(n) for n in ids],
        "street_pages": [
            (
                n,
                "https://guide.example/",
                choice(MONTHS[:2]),
                choice([200, 200, 404, None]),
                page,
            )
            for n, page in enumerate(rng.choices(EDGE_CASE_GUIDE_PAGES, k=num_users))
        ],
        "subscribers": [rng.subscriber(n) for n in ids],
        "advice_posts": posts,
        "word_forms": EDGE_CASE_WORD_FORMS,
        "documents": [
            (n, body, choice([lang, "unknown", None])) for n, _, lang, body in posts
        ],
        "pages": [(n, *page) for n, page in enumerate(EDGE_CASE_WEB_PAGES)],
    }
