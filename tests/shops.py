"""Small shop datasets for tests. All names, emails, addresses and corrupt records are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patronage import schemas
from patronage.schemas import TableSpec

Rows = list[dict]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    schemas.MONEY: pa.decimal128(10, 2),
    schemas.TIMESTAMP: pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "#hash",
    "it's",
    "Après 🧵",
    "x" * 300,
]
GUEST_ID = 1
HOUR = timedelta(hours=1)


def write_rows(path: Path, spec: TableSpec, rows: Iterable[dict], **options) -> None:
    """Atomically write rows to a single Parquet file. Missing columns default to null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path, **options)
    temp_path.replace(path)


def write_shop(data_dir: Path, tables: Mapping[TableSpec, Rows]) -> str:
    """Write all input tables to ``data_dir`` and return its path.

    Omitted tables are empty, except for the segment models, which default to ``models()``.
    """
    for spec in schemas.INPUT_TABLES:
        default_rows = models() if spec is schemas.SEGMENT_MODELS else []
        write_rows(
            data_dir / f"{spec.name}.parquet", spec, tables.get(spec, default_rows)
        )
    return str(data_dir)


def models() -> Rows:
    """Return the loyalty and order-value segment models.

    The last loyalty centroid is too distant to be assigned any customers, and one order-value
    cluster has no label.
    """
    return [
        {
            "model_name": "loyalty",
            "features": ["n_orders", "avg_days_to_order"],
            "center": [3.0, 100.0],
            "spread": [2.0, 120.0],
            "origin": [0.0, 0.0],
            "axes": [[1.0, 0.0], [0.0, 1.0]],
            "centroids": [[-0.31, -0.52], [-0.27, 1.63], [1.41, -0.13], [-90.0, -90.0]],
            "label_map": json.dumps(
                {0: "New, Quick", 1: "new, slow", 2: "Regular", 3: "Regular"}
            ),
        },
        {
            "model_name": "order_value",
            "features": [
                "avg_order_items",
                "max_order_items",
                "avg_item_value",
                "max_item_value",
            ],
            "center": [1.0, 2.0, 20.0, 40.0],
            "spread": [1.0, 2.0, 30.0, 50.0],
            "origin": [0.5, 0.25, 0.0, 0.1],
            "axes": [[0.5, 0.5, 0.5, 0.5], [0.5, 0.5, -0.5, -0.5]],
            "centroids": [[-0.613, 0.021], [0.737, 0.553], [0.911, -0.829]],
            "label_map": json.dumps({0: "Small", 1: "Full / Heavy"}),
        },
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp biased towards ties and values on or near time boundaries."""
    anchor = rng.choice(
        [
            datetime(2024, 1, 1),
            datetime(2023, 1, 1),
            datetime(2024, 12, 31),
            datetime(2021, 3, 14, 2, 30),
            datetime(2021, 3, 28, 2, 30),
            *[datetime(rng.randint(2020, 2024), rng.randint(1, 12), 1)] * 8,
        ]
    )
    days = rng.choice([0, 0, 0, 1, 7, -7, -366, rng.randint(-20, 20)])
    return anchor + timedelta(
        days, 1800 * rng.choice([0, 0, 1, 2, 47]), rng.choice([0, 0, 1, -1])
    )


def _random_price(rng: random.Random) -> Decimal | None:
    text = rng.choice(
        [None, "0", "0.10", "0.20", "0.30", "10", "10", "19.99", "120.50", "-10"]
    )
    return text and Decimal(text)


def _generate_accounts(rng: random.Random) -> Rows:
    def random_email() -> str:
        email = f"person{rng.randrange(90)}@example.test"
        edge_cases = [
            email.upper(),
            f"{email} ",
            "",
            " ",
            "É@example.test",
            "é@example.test",
        ]
        return rng.choice([email] * 12 + edge_cases + ["guest@example.test"] * 6)

    return [
        {
            "id": account_id,
            "email": "guest@example.test" if account_id == GUEST_ID else random_email(),
            "first_name": rng.choice(["Ann", "Bo", "", None]),
            "last_name": rng.choice(["Lee", "Ray"]),
            "street_address": rng.choice(EDGE_CASE_TEXTS),
            "postal_code": "00123",
            "age": rng.choice([None, 0, 30, 140]),
            "gender": rng.choice([None, "F", "rather not say"]),
            "city": rng.choice(EDGE_CASE_TEXTS),
            "country": rng.choice(
                [None, "España", "españa", "Deutschland", "Germany", ""]
            ),
            "latitude": rng.choice([None, 0.00001, -45.5]),
            "traffic_source": rng.choice([None, "Search", "search"]),
            "created_at": _random_timestamp(rng),
        }
        for account_id in [*range(-3, 150), 2**60]
    ]


def _generate_inventory(rng: random.Random) -> Rows:
    return [
        {
            "id": inventory_id,
            "product_id": rng.randrange(32),
            "created_at": _random_timestamp(rng),
            "sold_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            "cost": _random_price(rng) or Decimal("0.10"),
            "product_category": rng.choice(
                [None, "", "Hats", "hats", "Coats", "Après", "Socks"]
            ),
            "product_name": rng.choice(EDGE_CASE_TEXTS),
            "product_brand": rng.choice([None, "", "Brand"]),
            "product_retail_price": _random_price(rng),
            "product_department": rng.choice([None, "Men", "Women"]),
            "product_distribution_center_id": rng.choice([1, 1, 2, 2, 3, 99]),
        }
        for inventory_id in range(120)
    ]


def _generate_items(rng: random.Random) -> Rows:
    items = []
    for order_id in range(-5, 620):
        user_id = rng.choice([GUEST_ID, rng.randrange(-3, 160), rng.randrange(40)])
        ordered_at = _random_timestamp(rng)
        for _ in range(rng.choice([1, 1, 2, 3])):
            created_at = ordered_at if rng.random() < 0.9 else _random_timestamp(rng)
            items.append(
                {
                    "id": len(items),
                    "order_id": order_id,
                    "user_id": user_id if rng.random() < 0.95 else rng.randrange(160),
                    "product_id": rng.randrange(32),
                    "inventory_item_id": rng.choice(
                        [None, 7, *rng.sample(range(125), 4)]
                    ),
                    "status": rng.choice(
                        ["Complete"] * 8
                        + [None, "Cancelled", "Returned", "cancelled", "Returned "]
                    ),
                    "created_at": created_at,
                    "shipped_at": rng.choice(
                        [None, created_at + HOUR * rng.randint(-5, 50)]
                    ),
                    "delivered_at": rng.choice([None, created_at + HOUR * 30]),
                    "sale_price": None if user_id % 10 == 2 else _random_price(rng),
                }
            )
    return items


def _generate_orders(rng: random.Random, items: Rows) -> Rows:
    last_item_by_order = {
        item["order_id"]: item for item in items if item["order_id"] > 10
    }
    return [
        item
        | {
            "order_id": order_id,
            "num_of_item": rng.choice([0, 1, 2]),
            "returned_at": _random_timestamp(rng),
        }
        for order_id, item in (
            last_item_by_order | dict.fromkeys(range(900, 905), items[0])
        ).items()
    ]


def _events(rng: random.Random) -> Rows:
    events = []
    for session_index in range(200):
        user_id = rng.choice(
            [None, GUEST_ID, GUEST_ID, rng.randrange(160), rng.randrange(40)]
        )
        session_id = rng.choice([None, "long", "long", *[f"s{session_index}"] * 5])
        session_start = _random_timestamp(rng)
        for _ in range(rng.randint(1, 7)):
            event = {
                "user_id": rng.choice([user_id] * 5 + [None]),
                "session_id": session_id,
                "sequence_number": rng.randint(1, 5),
                "created_at": session_start
                + timedelta(minutes=rng.choice([0, 0, 10, 30, 60, 61])),
                "traffic_source": rng.choice([None, "Search", "Social"]),
                "uri": rng.choice([None, "", "/product/1", "/product/2"]),
                "event_type": rng.choice(
                    [None, "Cart", "purchase", *["product", "cart"] * 3]
                ),
            }
            events += [event] * rng.choice([1, 1, 1, 2])
    return [event | {"id": event_id} for event_id, event in enumerate(events)]


def _generate_item_changes(rng: random.Random, items: Rows) -> Rows:
    changes = [
        rng.choice(items)
        | {
            "change_id": change_id,
            "changed_at": datetime(2025, 1, rng.randint(1, 3)),
            "id": rng.choice([0, rng.randrange(40), 5000 + rng.randrange(12)]),
        }
        for change_id in range(80)
    ]
    return rng.sample(changes + changes[:10], len(changes) + 10)


def format_csv_line(spec: TableSpec, row: dict) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return (
            ""
            if value is None
            else f"{value:f}" if isinstance(value, float) else str(value)
        )

    return ",".join(format_field(row.get(name)) for name in spec.columns)


def _generate_csv_records(rng: random.Random, tables: Mapping[TableSpec, Rows]) -> Rows:
    corruption_templates = [
        "{},",
        '{}"',
        '"{}',
        "x{}",
        " {}",
        "99999999999999999999{}",
        "",
    ]
    lines = [("shop_nothing", "id"), ("shop_nothing", "1")]
    for spec in schemas.BASE_TABLES:
        rows = tables[spec][:130]
        clean_lines = [
            format_csv_line(spec, row) for row in rows + rng.choices(rows, k=10)
        ]
        corrupt_lines = [
            rng.choice(corruption_templates).format(text)
            for text in rng.choices(clean_lines, k=14)
        ]
        body = rng.sample(
            clean_lines + corrupt_lines, len(clean_lines) + len(corrupt_lines)
        ) + [format_csv_line(spec, {})]
        lines += [(spec.name, text) for text in [",".join(spec.columns), *body]]
    table_offsets = {
        table: position for position, (table, _) in reversed(list(enumerate(lines)))
    }
    return [
        {
            "record_id": position,
            "target_table": table,
            "file_name": f"{table}.csv",
            "record_no": position - table_offsets[table] + 1,
            "record_text": text,
        }
        for position, (table, text) in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[TableSpec, Rows]:
    """Generate shop tables with nulls, ties, boundary timestamps and orphaned foreign keys.

    The data is skewed: the guest account places about a third of the orders.
    """
    rng = random.Random(seed)
    items = _generate_items(rng)
    tables = {
        schemas.DISTRIBUTION_CENTERS: [
            {"id": center_id, "name": name, "latitude": 1.5, "longitude": -2.0}
            for center_id, name in enumerate(["North, Yard", "South", "South"], start=1)
        ],
        schemas.PRODUCTS: [
            {
                "id": product_id,
                "cost": Decimal("1.50"),
                "category": rng.choice([None, "Hats", "Hats", "Hats"]),
                "name": rng.choice(EDGE_CASE_TEXTS),
                "distribution_center_id": rng.choice([1, 1, 2, 3, 99]),
            }
            for product_id in range(30)
        ],
        schemas.INVENTORY: _generate_inventory(rng),
        schemas.ACCOUNTS: _generate_accounts(rng),
        schemas.ORDERS: _generate_orders(rng, items),
        schemas.ITEMS: items,
        schemas.EVENTS: _events(rng),
        schemas.ITEM_CHANGES: _generate_item_changes(rng, items),
    }
    return tables | {schemas.CSV_RECORDS: _generate_csv_records(rng, tables)}
