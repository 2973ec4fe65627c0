"""A small shop dataset of edge cases: nulls, duplicates, ties, boundary timestamps, hot keys and invalid amounts.

All data is synthetic, including the names, addresses and credentials.
"""

import random
from datetime import datetime, timedelta

from tests.support import (
    parse_timestamp,
    change,
    line,
    make_order,
    make_pageview,
    product,
    make_refund,
)

HOT_ORDER = 1
HOT_USER = 1
HOT_SESSION = 1
UNKNOWN = 9_000_000_001
PRODUCTS = 14
USERS = 30
ORDERS = 160
SESSIONS = 120

PRODUCT_NAMES = [
    "Tea Box",
    "Tea Box",
    "tea box",
    "Tea Box ",
    "Café",
    "Café",
    '"Big", 🎁',
    "～",
    "🎁" * 50,
]
EDGE_CASE_AMOUNTS = [
    0.0,
    1.005,
    -2.675,
    49.9900016,
    0.004,
    float("nan"),
    float("inf"),
    1e13,
]
# Timestamps at and outside the date dimension's bounds, at reporting period boundaries, and at both DST transitions.
EDGE_CASE_TIMESTAMPS = [
    "1969-12-31 23:59:59.5",
    "2009-12-31 23:59:59",
    "2010-01-01",
    "2040-02-12 23:59:59",
    "2040-02-13",
    "2024-02-29 12:00",
    "2025-03-09 02:30",
    "2025-03-31 23:59:59",
    "2025-04-01",
    "2025-11-02 01:30",
    "2025-12-30 23:59:59",
    "2025-12-31",
    "2026-01-01",
    "2026-03-01",
]
PAGEVIEW_GAPS = [
    timedelta(0),
    timedelta(seconds=40),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
]
URLS = [
    "/",
    "/product/a",
    "/PRODUCT/b?x=1",
    "/cart",
    "/Cart?y",
    "/billing",
    "/thanks",
    "/products",
    "",
    "?q",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    orders = _orders(rng)
    lines = _generate_order_lines(rng, orders)
    _add_resubmitted_orders(orders, lines)
    tables = {
        "raw_products": [
            product(
                product_id,
                (
                    PRODUCT_NAMES[product_id - 1]
                    if product_id <= len(PRODUCT_NAMES)
                    else None
                ),
                rng.time() - timedelta(200),
            )
            | {"description": rng.choice([None, "", "two\nlines"])}
            for product_id in range(1, PRODUCTS + 2)
        ],
        "raw_orders": orders,
        "raw_order_items": lines,
        "raw_order_item_refunds": _generate_refunds(rng, lines),
        "raw_users": _generate_users(rng),
        "raw_employees": [
            {"employee_id": employee_id, "salary": salary}
            for employee_id, salary in enumerate([*EDGE_CASE_AMOUNTS, None])
        ],
        "raw_website_sessions": _generate_sessions(rng, orders),
        "raw_website_pageviews": _generate_pageviews(rng),
        "order_item_changes": _generate_line_changes(rng, lines),
        "product_changes": _generate_product_changes(rng),
    }
    return {name: [_spread_ids(row) for row in rows] for name, rows in tables.items()}


def _spread_ids(row: dict) -> dict:
    """Scale up the IDs so that even this small dataset spans many partitions of a stored table."""
    id_columns = ("order_id", "order_item_id", "website_session_id", "change_id")
    return row | {
        column: row[column] * 1000
        for column in id_columns
        if row.get(column) is not None
    }


class RandomDataGenerator(random.Random):
    def time(self) -> datetime:
        if self.random() < 0.15:
            return parse_timestamp(self.choice(EDGE_CASE_TIMESTAMPS))
        return datetime(2024, 11, 1) + timedelta(hours=self.randrange(12_300))

    def key(self, max_id: int) -> int | None:
        """Return a skewed foreign key: 1 about a third of the time, and occasionally null or unmatched."""
        return self.choices(
            [1, None, UNKNOWN, self.randint(1, max_id)], [33, 4, 3, 60]
        )[0]

    def amount(self) -> float:
        return self.choice(
            EDGE_CASE_AMOUNTS if self.random() < 0.08 else [5.0, 10.01, 19.99, 20.0]
        )

    def or_null(self, value):
        return None if self.random() < 0.08 else value

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with duplicates of a random sample and many duplicates of the first row."""
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _orders(rng: RandomDataGenerator) -> list[dict]:
    return [
        make_order(
            order_id,
            rng.key(USERS),
            rng.key(PRODUCTS),
            rng.time(),
            rng.amount(),
            rng.key(SESSIONS),
        )
        for order_id in range(1, ORDERS + 1)
    ]


def _generate_order_lines(rng: RandomDataGenerator, orders: list[dict]) -> list[dict]:
    lines = []
    for order in [*orders, make_order(None), make_order(UNKNOWN, time="2023-05-05")]:
        line_count = (
            200 if order["order_id"] == HOT_ORDER else rng.choice([0, 1, 1, 2, 3, 4, 7])
        )
        for position in range(line_count if order in orders else 5):
            primary_flag = (
                int(position == 0) if rng.random() < 0.95 else rng.choice([0, 2])
            )
            created_at = order["created_at"] if rng.random() < 0.85 else rng.time()
            lines.append(
                line(
                    len(lines) + 1,
                    order["order_id"],
                    rng.key(PRODUCTS),
                    rng.amount(),
                    created_at,
                    primary_flag,
                    rng.amount(),
                )
            )
    return [
        *lines,
        line(-5, 2, 3, float("nan"), "2022-06-01", 0),
        line(2**52, None, 4, time="2021-01-01"),
    ]


def _add_resubmitted_orders(orders: list[dict], lines: list[dict]) -> None:
    """Append resubmitted orders that cross an hour boundary, with gaps below, at and above 60 seconds."""
    created_at = parse_timestamp("2025-03-09 01:59:10")
    for gap_seconds in (0, 0, 59.5, 60, 60.000001, 10):
        created_at += timedelta(seconds=gap_seconds)
        orders.append(make_order(len(orders) + 1, HOT_USER, 2, created_at))
        for position, product_id in enumerate(
            [2, 3] if gap_seconds == 10 else [2, 3, 3]
        ):
            lines.append(
                line(
                    len(lines) + 1,
                    len(orders),
                    product_id,
                    time=created_at,
                    primary=int(position == 0),
                )
            )


def _generate_refunds(rng: RandomDataGenerator, lines: list[dict]) -> list[dict]:
    refunds = []
    for refund_id in range(1, 150):
        order_line = rng.choice(lines)
        amount = rng.choice(
            [1.0, 2.5, 5.0, -1.0, order_line["price_usd"], rng.amount()]
        )
        refunded_at = order_line["created_at"] + timedelta(
            rng.choice([-2, 0, 7, 8, 30, 90, 180, 181])
        )
        line_id = rng.choices([order_line["order_item_id"], None, UNKNOWN], [20, 1, 1])[
            0
        ]
        refunds.append(
            make_refund(
                refund_id, line_id, rng.or_null(amount), rng.or_null(refunded_at)
            )
        )
    return rng.with_repeats(refunds)


def _generate_users(rng: RandomDataGenerator) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "email": rng.or_null(
                rng.choice(["", " ", " U{}@x.example", "u{}@x.example"]).format(
                    rng.randrange(25)
                )
            ),
            "password_salt": "made-up-salt",
            "password_hash": "made-up-hash",
            "shipping_street_ddress": rng.choice(
                ["1 Mill Lane", "1 MILL LANE ", "2 Mill Lane", "", None]
            ),
            "shipping_postal_code": rng.choice(["00100", "00100", "100"]),
            "shipping_state": rng.choice(["North", " north", "", None]),
            "shipping_country": rng.choice(
                ["Éire", "éire ", "Elsewhere", "(none)", None]
            ),
            "created_at": rng.or_null(rng.time()),
        }
        for user_id in range(1, USERS + 3)
    ]


def _generate_sessions(rng: RandomDataGenerator, orders: list[dict]) -> list[dict]:
    lead_times = [
        timedelta(0),
        timedelta(30),
        timedelta(30, microseconds=1),
        timedelta(microseconds=-1),
        timedelta(3),
    ]
    sessions = []
    for session_id in range(1, SESSIONS + 1):
        order = rng.choice(orders)
        sessions.append(
            {
                "website_session_id": session_id,
                "user_id": order["user_id"],
                "is_repeat_session": rng.choice([0, 1, 2, None]),
                "utm_source": rng.choice(["mail", " Mail", "search", "", None]),
                "utm_campaign": rng.choice(["spring", "ÉTÉ", None]),
                "device_type": rng.choice(["desktop", "mobile", "Mobile ", "", None]),
                "created_at": rng.or_null(order["created_at"] - rng.choice(lead_times)),
            }
        )
    return rng.with_repeats(sessions)


def _generate_pageviews(rng: RandomDataGenerator) -> list[dict]:
    last_viewed_at, pageviews = {}, []
    for pageview_id in rng.sample(range(1, 901), 900):
        session_id = rng.key(SESSIONS // 2)
        last_viewed_at[session_id] = last_viewed_at.get(
            session_id, rng.time()
        ) + rng.choice(PAGEVIEW_GAPS)
        pageviews.append(
            make_pageview(
                pageview_id,
                session_id,
                rng.or_null(last_viewed_at[session_id]),
                rng.choice(URLS),
            )
        )
    dead_end_pageviews = [
        make_pageview(n, SESSIONS, "2025-06-01", url)
        for n, url in enumerate(["/help", "/faq", "/help"], 901)
    ]
    return rng.with_repeats(pageviews + dead_end_pageviews)


def _generate_line_changes(rng: RandomDataGenerator, lines: list[dict]) -> list[dict]:
    target_lines = [
        *rng.sample(lines, 25),
        *(line(5000 + i, 3, 2) for i in range(6)),
        line(None, 3, 2),
    ]
    updates = [
        {},
        {"price_usd": 9999.994},
        {"price_usd": 9999.995},
        {"cogs_usd": float("nan")},
        {"price_usd": None},
        {"created_at": None},
        {"created_at": parse_timestamp("2026-04-02")},
        {"order_id": None, "product_id": 5},
        {"is_primary_item": None},
    ]
    changes = []
    for change_id in range(1, 90):
        target = rng.choice(target_lines)
        is_deleted = rng.random() < 0.25
        payload = (
            {"order_item_id": target["order_item_id"]}
            if is_deleted
            else target | rng.choice(updates)
        )
        changes.append(change(change_id, rng.randint(1, 3), payload, is_deleted))
    return rng.with_repeats(changes)


def _generate_product_changes(rng: RandomDataGenerator) -> list[dict]:
    changes = []
    for change_id in range(1, 30):
        payload = {
            "product_id": rng.or_null(rng.randint(8, PRODUCTS + 5)),
            "created_at": rng.or_null(rng.time()),
            "product_name": rng.choice(
                [f"Renamed {change_id}", "", "é" * 50, "x" * 50 + " ", None]
            ),
            "description": rng.choice([None, f"Edit {change_id}"]),
        }
        changes.append(change(change_id, rng.randint(1, 3), payload))
    return rng.with_repeats(changes)
