"""Row-by-row builders for small shop test datasets. All names, addresses and malformed text are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.sources.schemas import (
    CUSTOMERS,
    EXPORT_LINES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCES,
    WEB_LOGS,
    Source,
)
from tillwise.sources.tables import BYTE_ORDER_MARK


def make_line_item(
    price: float | None = 1000, product: int = 1, quantity: int = 1, discount: float = 0
) -> tuple:
    return product, quantity, price, discount


def format_csv_line(values: tuple | list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def write_rows(path: Path, source: Source, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(source.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(source.schema)), path)


class ShopBuilder:
    """Collects raw rows, assigns sequential ids from 1, and writes one Parquet file per source table."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows: dict[Source, list[tuple]] = {source: [] for source in SOURCES}

    def order(
        self,
        customer_id: int | None,
        timestamp: str | None,
        *line_items: tuple,
        channel: str = "web",
        status: str | None = "delivered",
    ) -> int:
        order_id = self._add(ORDERS, customer_id, timestamp, channel, status)
        for line_item in line_items:
            self.item(order_id, line_item)
        return order_id

    def item(self, order_id: int, line_item: tuple) -> int:
        return self._add(ORDER_ITEMS, order_id, *line_item)

    def event(
        self,
        customer_id: int | None,
        timestamp: str,
        event_type: str = "view",
        product: int | None = 1,
        session: int = 1,
    ) -> int:
        return self._add(
            WEB_LOGS,
            customer_id,
            datetime.fromisoformat(timestamp),
            event_type,
            product,
            session,
        )

    def customer(
        self,
        gender: str | None = "F",
        born: str | None = "1990-01-01",
        city: str | None = "가",
    ) -> int:
        return self._add(
            CUSTOMERS,
            "아무개",
            gender,
            born,
            "2023-01-01",
            city,
            "someone@example.invalid",
        )

    def product(
        self,
        category: str | None = "tools",
        price: str | None = "1000",
        cost: float = 600,
        name: str | None = "망치",
    ) -> int:
        return self._add(PRODUCTS, name, category, price, cost)

    def deliver(self, source: Source, *records: str, header: str | None = None) -> None:
        """Add the header and records of one CSV export file to the source's feed."""
        file_name = f"{source.feed}_{len(self.rows[EXPORT_LINES])}.csv"
        for line_no, text in enumerate(
            [header or ",".join(source.columns), *records], start=1
        ):
            self._add(EXPORT_LINES, source.feed, file_name, line_no, text)

    def write(self) -> str:
        for source, rows in self.rows.items():
            write_rows(self.folder / f"{source.name}.parquet", source, rows)
        return str(self.folder)

    def _add(self, source: Source, *values: object) -> int:
        key = len(self.rows[source]) + 1
        self.rows[source].append((key, *values))
        return key


_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-02-30 10:00:00",
    "2024-03-10 02:30:00",
    "2024-3-5 10:00:00",
    "2024-03-05T10:00:00",
    "2024-03-05 10:00:00 ",
    "2024-03-05 10:00:00\n",
    "2024-03-05 24:00:00",
    "2024-03-05 23:59:60",
    "2024-04-01 00:00:00",
    "2024-06-30 23:59:59",
    "2024-07-01 00:00:00",
]
_BIRTH_DATES = [
    *[
        None,
        "",
        "1900-01-01",
        "1923-05-05",
        "1924-05-05",
        "1990-02-30",
        "1990-1-1",
        "2024-03-01",
    ],
    *[f"{year}-12-31" for year in (1964, 1965, 1974, 1975, 1994, 1995, 2005)] * 3,
]
_CATEGORIES = [
    "공구",
    " 공구\t",
    "　원예 ",
    "Home Care",
    "home care",
    "total",
    "😀",
    "￦",
    " ",
    None,
]
_PRICES = [
    "8200",
    "8200.0",
    " 8,200 원",
    "0",
    "-0",
    "-500",
    "1e3",
    "+5",
    ".5",
    "문의",
    "",
    None,
]


def build_edge_case_shop(folder: Path, seed: int, num_orders: int = 400) -> ShopBuilder:
    """Build a dataset with ties, boundary values, nulls, duplicates, unknown ids, bulk orders and malformed exports."""
    shop = ShopBuilder(folder)
    rng = random.Random(seed)
    for _ in range(60):
        gender = rng.choice(["F", "M", "여", "남", "f", None])
        shop.customer(
            gender, rng.choice(_BIRTH_DATES), rng.choice(["가", "나", "나 ", None])
        )
        name = rng.choice(["망치", ' a, "b" ', None])
        shop.product(
            rng.choice(_CATEGORIES),
            rng.choice(_PRICES),
            rng.choice([0.1, 500, 25_000]),
            name,
        )
    customer_ids = [None, None, *[5] * 20, *range(3, 75)]
    _add_orders(shop, rng, customer_ids, num_orders)
    _add_events(shop, rng, customer_ids, sessions=num_orders // 2)
    for source in (ORDERS, ORDER_ITEMS, WEB_LOGS, PRODUCTS, CUSTOMERS):
        _add_deliveries(shop, rng, source)
        rows = shop.rows[source]
        rows += rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    return shop


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of days and times, so that ties and gaps of exactly 30 or 90 days are common."""
    day = rng.randrange(0, 182, 5) + rng.choice([0, 0, 1])
    return datetime(2024, 1, 1) + timedelta(
        days=day, seconds=rng.choice([0, 43_200, 43_201, 86_399])
    )


def _add_orders(
    shop: ShopBuilder,
    rng: random.Random,
    customer_ids: list[int | None],
    num_orders: int,
) -> None:
    def random_line_item(product_id: int) -> tuple:
        price = rng.choice([None, 0.1, 0.25, 1000, 1000, 25_000, 50_000, 19_999.99])
        discount = (
            0.2
            if product_id == 2
            else rng.choice([0, 0, 0, 0, 0.07, 0.1, 0.2, 0.29, 1, -0.05, 1.1])
        )
        return make_line_item(price, product_id, rng.choice([0, 1, 1, 2, 4]), discount)

    for i in range(num_orders):
        if i % 70 == 69:
            product_ids = rng.sample(range(1, 200), 60)
        else:
            product_ids = rng.choices(
                [1, 2, 3] * 9 + [*range(4, 66)], k=rng.randrange(5)
            )
        shop.order(
            rng.choice(customer_ids),
            (
                rng.choice(_EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.15
                else str(_random_timestamp(rng))
            ),
            *map(random_line_item, product_ids),
            channel=rng.choice(["web", "web", "app", "app", "store", "Web", "total"]),
            status=rng.choice(
                ["delivered"] * 4
                + ["shipped", "canceled", "returned", "Canceled", "", None]
            ),
        )
    shop.item(num_orders + 1000, make_line_item())


def _add_events(
    shop: ShopBuilder, rng: random.Random, customer_ids: list[int | None], sessions: int
) -> None:
    gap_seconds = [0, 0, 0.5, 60, 1800, 1801, 86_400, 86_401, -3600, -3600.5]
    start_times = [
        datetime(2023, 6, 30),
        datetime(2024, 3, 10, 2),
        *(_random_timestamp(rng) for _ in range(sessions)),
    ]
    for session_id, timestamp in enumerate(sorted(start_times)):
        session_customer_id = rng.choice(customer_ids)
        event_types = rng.choices(
            ["view", "cart", "cart", "purchase", "search", "View"], k=rng.randrange(6)
        )
        for event_type in rng.sample(["view", *event_types], len(event_types) + 1):
            customer_id = rng.choice([session_customer_id] * 5 + [None, 5])
            shop.event(
                customer_id,
                str(timestamp),
                event_type,
                rng.choice([None, *range(1, 70, 2)]),
                session_id,
            )
            timestamp += timedelta(seconds=rng.choice(gap_seconds))


def _add_deliveries(shop: ShopBuilder, rng: random.Random, source: Source) -> None:
    """Add export files that resend rows under their original, other existing or new ids, mixed with malformed lines."""
    rows = shop.rows[source]
    header = ",".join(source.columns)
    for bom in ("", BYTE_ORDER_MARK):
        records = ["", header, "오류, " * 300]
        for row in rng.choices(rows, k=len(rows) // 3):
            random_id = rng.randrange(len(rows) + 20)
            edge_case_ids = [
                "",
                "#7",
                " 7",
                "7.5",
                "7.00",
                "+7",
                2**63,
                f"{BYTE_ORDER_MARK}7",
                2**63 - 1,
                -3,
            ]
            values = [
                rng.choice(
                    [row[0], random_id, f"{random_id}.0", rng.choice(edge_case_ids)]
                ),
                *row[1:],
            ]
            if rng.random() < 0.2:
                values[rng.randrange(1, len(values))] = rng.choice([None, "x", 3])
            records.append(
                format_csv_line(
                    rng.choice([values] * 8 + [values[:-1], [*values, None]])
                )
            )
        shop.deliver(source, *records, header=bom + header)
    if source is CUSTOMERS:
        reordered = ['#1,"a ""b"", c",8.0,d', ',"",9,', "x,y,,z"]
        shop.deliver(source, *reordered, header='note,"city",customer_id,city')
        shop.deliver(source, "아무개,F", header="name,gender")
