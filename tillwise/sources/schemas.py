"""Declared schemas of the raw tables.

The first column of each table is its key. A key may repeat, but rows that share a key are identical, so
deduplicating by key is equivalent to dropping exact duplicates. ``NOT NULL`` marks the fields that are
required for a delivered CSV record to pass validation.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# Values that have a dedicated column or special handling in reports. Others may occur in the data.
CHANNELS = ("store", "web", "app")
STATUSES = ("delivered", "shipped", "pending", "canceled", "returned")
REVERSED_STATUSES = ("canceled", "returned")
FUNNEL_STAGES = ("view", "cart", "purchase")


@dataclass(frozen=True)
class Source:
    """A raw table definition: table name, CSV feed name and schema."""

    name: str
    feed: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


ORDERS = Source(
    "shop_orders",
    "orders",
    """order_id bigint NOT NULL, customer_id bigint, order_datetime string, channel string NOT NULL,
    status string""",
)
ORDER_ITEMS = Source(
    "order_items",
    "order_items",
    """order_item_id bigint NOT NULL, order_id bigint NOT NULL, product_id bigint NOT NULL,
    quantity int NOT NULL, unit_price double, discount double NOT NULL""",
)
WEB_LOGS = Source(
    "web_logs",
    "web_logs",
    """log_id bigint NOT NULL, customer_id bigint, event_time timestamp_ntz NOT NULL,
    event_type string NOT NULL, product_id bigint, session_id bigint NOT NULL""",
)
CUSTOMERS = Source(
    "shop_customers",
    "customers",
    """customer_id bigint NOT NULL, name string, gender string, birth_date string, signup_date string,
    city string, email string""",
)
PRODUCTS = Source(
    "shop_products",
    "products",
    "product_id bigint NOT NULL, product_name string, category string, price string, cost double NOT NULL",
)
# Raw CSV deliveries awaiting ingestion, one row per text line. line_id increases in delivery order.
EXPORT_LINES = Source(
    "export_lines",
    "export_lines",
    """line_id bigint NOT NULL, feed string NOT NULL, file_name string NOT NULL, line_no int NOT NULL,
    line_text string""",
)
SOURCES = (ORDERS, ORDER_ITEMS, WEB_LOGS, CUSTOMERS, PRODUCTS, EXPORT_LINES)
