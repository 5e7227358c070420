"""Small marketplace datasets for tests. All names, contacts and passwords are synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.support import records

CODES = records(
    "kind code_id name cat_id",
    ("usr_type", 1, "Staff", None),
    ("usr_type", 2, "Buyer", None),
    ("usr_type", 3, "Seller", None),
    ("usr_type", 4, "Courier", None),
    ("category", 1, "Greens", None),
    ("category", 2, " orchard ", None),
    ("prd_type", 1, "Kale", 1),
    ("prd_type", 2, "Plum", 2),
    ("prd_type", 3, "Pear", 2),
    ("pay_stat", 1, "Open", None),
    ("pay_stat", 2, "Paid", None),
    ("pay_stat", 3, "Cancelled", None),
    ("shp_stat", 1, "Packing", None),
    ("shp_stat", 2, "Sent", None),
    ("period", 1, "Winter", None),
)


def make_user(usr_id: int, usr_type_id: int = 2, **overrides) -> dict:
    account = {"usr_id": usr_id, "username": f"user{usr_id}", "password": "(masked)"}
    return {**account, "usr_type_id": usr_type_id, **overrides}


def make_product(prd_id: int, **overrides) -> dict:
    return {
        "prd_id": prd_id,
        "name": "kale",
        "cat_id": 1,
        "prd_type_id": 1,
        "shop_id": 1,
        **overrides,
    }


def make_header(ord_id: int, order_date="2026-01-15T10:30:00", **overrides) -> dict:
    return {
        "ord_id": ord_id,
        "order_date": order_date,
        "usr_id": 2,
        "pay_stat_id": 2,
        **overrides,
    }


def make_line(ord_id: int, seq: int, prd_id: int = 1, **overrides) -> dict:
    defaults = {"qty": 1, "unit_price": 10, "shp_stat_id": 1}
    return {"ord_id": ord_id, "seq": seq, "prd_id": prd_id, **defaults, **overrides}


def make_posted_line(**changes) -> dict:
    return {"prd_id": 1, "qty": 2, "unit_price": 99.9, "shp_stat_id": 2, **changes}


def posted_order(ord_id=123, **changes) -> str:
    order = {
        "ord_id": ord_id,
        "usr_id": 2,
        "pay_stat_id": 2,
        "lines": [make_posted_line()],
    }
    return json.dumps({**order, **changes})


def make_inbox(*bodies: str | None) -> list[dict]:
    return [{"doc_id": doc_id, "body": body} for doc_id, body in enumerate(bodies, 1)]


def make_clean_market(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build a valid dataset with one shop, two products, two orders and two campaigns."""
    return {
        "lookup_code": CODES,
        "app_user": [make_user(1, 1), make_user(2, name="Ada"), make_user(3, 3)],
        "shop": records(
            "shop_id shop_name rating_avg usr_id", (1, "Hill Farm", "4.50", 3)
        ),
        "product": [
            make_product(1, description="curly", price=40, stock=50, discount=5),
            make_product(2, name="plum", price=85, stock=100, cat_id=2, prd_type_id=2),
        ],
        "ord_hdr": [
            make_header(1, total_amount=900, total_discount=60),
            make_header(2, total_amount=165, total_discount=0, pay_stat_id=1),
        ],
        "ord_dtl": [
            make_line(1, 1, unit_price=40, discount=3),
            make_line(1, 2, 2, unit_price=85),
            make_line(2, 1, qty=2, unit_price=40),
            make_line(2, 2, 2, unit_price=85),
        ],
        "campaign": records(
            "cmp_id name discount start_date end_date period_id",
            (1, "Frost days", 10, "2026-01-01", "2026-01-10", 1),
            (2, "Thaw", 15, "2026-01-11", "2026-01-12", 1),
        ),
        "cmp_prd": records("cmp_id seq prd_id", (1, 1, 1), (1, 2, 2), (2, 1, 2)),
        **overrides,
    }


# Deliberately messy synthetic text.
TEXTS = ["", "  ", " a b ", "\tTab\t", " x ", "straße", "ผักสด", 'q"\n🌱', "é" * 128]
NUMBERS = [None, 0, -2, 1, 1, 2, "0.35", "12.50", "250.05"]


class _RandomDataGenerator(random.Random):
    def id(self, max_id: int) -> int:
        """Return the hot key 2 (33%), a random id up to ``max_id`` (63%) or an unknown id (4%)."""
        return self.choices([2, self.randint(1, max_id), 9_000_000_001], [33, 63, 4])[0]

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def time(self, days_back: int = 60) -> datetime:
        day = datetime(2026, 7, 5) - timedelta(
            self.randint(0, self.choice([20, days_back]))
        )
        return day + timedelta(
            seconds=self.choice([0, 86_399.999999, self.uniform(0, 86_399)])
        )

    def numbers(self, columns: str) -> dict:
        return {name: self.choice(NUMBERS) for name in columns.split()}

    def listing(self) -> dict:
        return {
            "name": self.choice(TEXTS),
            "description": self.maybe(self.choice(TEXTS)),
            **self.numbers("price stock discount"),
            "cat_id": self.id(2),
            "prd_type_id": self.id(4),
            "shop_id": self.id(6),
            "created_at": self.time(),
        }

    def promotion(self) -> dict:
        start = self.time(90)
        return {
            "name": self.maybe(self.choice(TEXTS)),
            **self.numbers("discount"),
            "start_date": self.maybe(start),
            "end_date": self.maybe(
                start + timedelta(self.choice([-3, -0.2, 0, 1, 4, 30]))
            ),
            "period_id": self.id(1),
        }

    def purchase(self) -> dict:
        return {
            "prd_id": self.id(25),
            "shp_stat_id": self.id(2),
            **self.numbers("qty unit_price discount"),
            "rating": self.choice([None, -1, 1, 2, "3.5", "4.2", 5, "9.9"]),
            "comment_text": self.maybe(self.choice(TEXTS)),
        }

    def feed(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Assign sequential ids, add duplicates (one row heavily repeated) and shuffle the rows."""
        rows = [
            {**row, id_column: row_id, "received_at": self.time(1)}
            for row_id, row in enumerate(rows, 1)
        ]
        rows += self.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def make_dirty_market(seed: int = 7) -> dict[str, list[dict]]:
    """Build a dataset with nulls, negatives, orphans, ties, duplicates and skew in every key."""
    rng = _RandomDataGenerator(seed)
    emails = [
        " ",
        *(f" Box{n}@mail.example" for n in range(30)),
        "box1@mail.example ",
        "15",
    ]
    phones = ["000-000", "n/a", "+1 5", *(f"0{n}" for n in range(150)), "15"]
    campaign_products = sorted({(rng.id(20), rng.id(25)) for _ in range(70)})
    edge_case_codes = records(
        "kind code_id name cat_id",
        ("prd_type", 4, None, None),
        ("prd_type", 5, "Pear", 2),
        ("prd_type", 6, "Lost", 77),
        ("pay_stat", 4, None, 88),
    )
    return {
        "lookup_code": CODES + edge_case_codes,
        "app_user": [
            make_user(
                usr_id,
                rng.choice([1, 2, 3, 3, 99]),
                username=rng.choice(["", "Twin", "twin", f"user{usr_id}"]),
                name=rng.maybe(rng.choice(TEXTS)),
                email=rng.maybe(rng.choice(emails)),
                tel1=rng.maybe(rng.choice(phones)),
                tel2=rng.choice([None, None, rng.choice(phones)]),
            )
            for usr_id in range(1, 61)
        ],
        "shop": [
            {
                "shop_id": shop_id,
                "shop_name": name,
                "rating_avg": rating,
                "usr_id": rng.id(60),
            }
            for shop_id, name, rating in zip(
                range(1, 6), TEXTS[1:], [None, -1, 0, "4.25", 5]
            )
        ],
        "product": [{"prd_id": prd_id, **rng.listing()} for prd_id in range(1, 28)],
        "ord_hdr": [
            make_header(
                ord_id,
                rng.maybe(rng.time(500)),
                usr_id=rng.id(60),
                pay_stat_id=rng.id(4),
                created_at=rng.time(),
                **rng.numbers("total_amount total_discount"),
            )
            for ord_id in range(1, 161)
        ],
        "ord_dtl": [
            {
                "ord_id": rng.id(150),
                "seq": seq,
                **rng.purchase(),
                "created_at": rng.time(300),
            }
            for seq in range(-5, 900)
        ],
        "campaign": [{"cmp_id": cmp_id, **rng.promotion()} for cmp_id in range(1, 23)],
        "cmp_prd": [
            {"cmp_id": cmp_id, "seq": rng.randint(-3, 40), "prd_id": prd_id}
            for cmp_id, prd_id in campaign_products
        ],
        "order_inbox": rng.feed(
            "doc_id", [{"body": _make_dirty_body(rng)} for _ in range(300)]
        ),
        "ord_dtl_entry": rng.feed(
            "entry_id", [_make_dirty_entry(rng) for _ in range(400)]
        ),
        "cmp_prd_entry": rng.feed(
            "entry_id",
            [
                {"cmp_id": rng.maybe(rng.id(22)), "prd_id": rng.maybe(rng.id(27))}
                for _ in range(200)
            ],
        ),
        "catalog_edit": rng.feed("edit_id", [_make_dirty_edit(rng) for _ in range(80)]),
    }


def _make_dirty_entry(rng: _RandomDataGenerator) -> dict:
    edge_case = rng.choice(
        [
            {"discount": "999.995"},
            {"discount": "999.9949"},
            {"rating": "-9.95"},
            {"prd_id": None},
        ]
    )
    return {
        "ord_id": rng.maybe(rng.choice([rng.id(150), rng.randint(148, 162)])),
        "seq": rng.choice([None, None, rng.randint(-4, 12), rng.randint(890, 930)]),
        **rng.purchase(),
        **(edge_case if rng.random() < 0.1 else {}),
    }


def _make_dirty_edit(rng: _RandomDataGenerator) -> dict:
    fields = {
        **rng.listing(),
        **rng.promotion(),
        "shop_id": rng.id(8),
        "prd_id": rng.id(40),
        "cmp_id": rng.id(30),
        "usr_id": rng.id(60),
        "rating_avg": rng.choice([None, -1, "3.75"]),
    }
    return {
        "entity": rng.choice(["shop", "product", "product", "campaign", "coupon"]),
        "is_deleted": rng.random() < 0.2,
        **{name: rng.maybe(value) for name, value in fields.items()},
    }


def _make_dirty_body(rng: _RandomDataGenerator) -> str | None:
    """Build an order document that is deliberately corrupted in most cases."""
    values = [
        None,
        0,
        "0",
        "2",
        2.0,
        2.5,
        -1,
        1.005,
        999.995,
        1e9,
        1e30,
        "",
        "x",
        True,
        [],
        "NaN",
    ]
    dates = [
        None,
        "",
        "2026-07-02",
        "2026-03-08T02:30:00",
        "2026-07-02T23:59:59.999-07:00",
        "2026-07-02T08:15+0530",
        "2026-02-30",
        "2026-07-02T25:00:00Z",
        "soon",
        20260702,
    ]

    def maybe_corrupt(fields: dict, optional_fields: str) -> dict:
        if rng.random() < 0.2:
            fields[rng.choice([*fields, *optional_fields.split()])] = rng.choice(values)
        return fields

    lines = [
        maybe_corrupt(
            make_posted_line(
                prd_id=rng.id(25),
                seq=rng.choice([None, None, None, rng.randint(-1, 4)]),
                comment_text=rng.choice([None] * 20 + TEXTS),
            ),
            "discount rating",
        )
        for _ in range(rng.randint(1, 4))
    ]
    if rng.random() < 0.05:
        lines.insert(
            rng.randint(0, 1), rng.choice([None, 5, json.dumps(make_posted_line())])
        )
    order = {
        "ord_id": rng.choice([500, rng.randint(150, 400), rng.randint(150, 400)]),
        "usr_id": rng.id(60),
        "pay_stat_id": rng.id(4),
        "lines": lines,
    }
    order = {
        **maybe_corrupt(order, "total_amount total_discount"),
        "order_date": rng.choice(dates),
    }
    body = json.dumps(
        order, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        body[:-9],
        f"[{body}]",
        f"{body} x",
        body * 2,
        f"{body},{body}",
        "null",
    ]
    return rng.choice(malformed) if rng.random() < 0.1 else body
