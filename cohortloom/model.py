"""Table definitions: column types, keys, defaults and constraints.

Reader schemas and the validation rules for loads and data quality checks are all derived from
this module, so each column is declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class Default(Enum):
    """The default value used when an insert omits a column."""

    INSERT_TIME = "insert time"
    ZERO = "zero"
    TRUE = "true"
    NEXT_ID = "next id"


@dataclass(frozen=True)
class Field:
    """A column definition. Bounds are inclusive; ``parent`` is the table a foreign key references."""

    name: str
    type: str
    nullable: bool = False
    default: Default | None = None
    minimum: int | None = None
    maximum: int | None = None
    max_length: int | None = None
    parent: str | None = None
    holds_json: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key and columns."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def assigns_ids(self) -> bool:
        return any(field.default is Default.NEXT_ID for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CUSTOMERS = Table(
    "shop_customers",
    key=("id",),
    fields=(
        Field("id", "bigint"),
        Field("referrer_id", "bigint", nullable=True, parent="shop_customers"),
        Field("created_at", "timestamp_ntz", default=Default.INSERT_TIME),
    ),
)
PRODUCTS = Table(
    "shop_products",
    key=("id",),
    fields=(Field("id", "bigint"), Field("cost", "decimal(12,4)")),
)
ORDERS = Table(
    "shop_orders",
    key=("id",),
    fields=(
        Field("id", "bigint"),
        Field("customer_id", "bigint", parent="shop_customers"),
        Field("status", "string"),
        Field("created_at", "timestamp_ntz"),
    ),
)
ORDER_ITEMS = Table(
    "shop_order_items",
    key=("order_id", "product_id"),
    fields=(
        Field("order_id", "bigint", parent="shop_orders"),
        Field("product_id", "bigint", parent="shop_products"),
        Field("qty", "int", minimum=1),
        Field("price", "decimal(12,4)", minimum=0),
        Field(
            "discount_pct",
            "decimal(5,4)",
            nullable=True,
            default=Default.ZERO,
            minimum=0,
            maximum=1,
        ),
    ),
)
PAYMENTS = Table(
    "shop_payments",
    key=("order_id", "paid_at"),
    fields=(
        Field("order_id", "bigint", parent="shop_orders"),
        Field("amount", "decimal(12,2)", minimum=0),
        Field("paid_at", "timestamp_ntz"),
    ),
)
EVENTS = Table(
    "shop_events",
    key=("id",),
    fields=(
        Field("id", "bigint", default=Default.NEXT_ID),
        Field("customer_id", "bigint", parent="shop_customers"),
        Field("happened_at", "timestamp_ntz", default=Default.INSERT_TIME),
        Field("payload", "string", holds_json=True),
    ),
)
CAMPAIGN_HISTORY = Table(
    "campaign_history",
    key=("customer_id", "campaign", "valid_from"),
    fields=(
        Field("customer_id", "bigint", parent="shop_customers"),
        Field("campaign", "string"),
        Field("valid_from", "timestamp_ntz"),
        Field("valid_to", "timestamp_ntz", nullable=True),
        Field("current", "boolean", default=Default.TRUE),
    ),
)

PERSONS = Table(
    "persons",
    key=("id",),
    fields=(
        Field("id", "bigint"),
        Field("full_name", "string", max_length=100),
        Field("headline", "string", max_length=200),
        Field("location", "string", max_length=100),
        Field("employment_type", "string", max_length=50),
        Field("years_experience", "int"),
        Field("summary", "string"),
    ),
)
SKILLS = Table(
    "person_skills",
    key=("id",),
    fields=(
        Field("id", "bigint", default=Default.NEXT_ID),
        Field("person_id", "bigint", parent="persons"),
        Field("name", "string", max_length=80),
        Field("level", "int", minimum=1, maximum=5),
        Field("years", "int", minimum=0),
        Field("last_used", "date", nullable=True),
    ),
)
PROJECTS = Table(
    "person_projects",
    key=("id",),
    fields=(
        Field("id", "bigint", default=Default.NEXT_ID),
        Field("person_id", "bigint", parent="persons"),
        Field("title", "string", max_length=160),
        Field("role", "string", max_length=100),
        Field("domain", "string", nullable=True, max_length=100),
        Field("start_date", "date"),
        Field("end_date", "date", nullable=True),
        Field("outcome", "string", nullable=True),
        Field("tech_stack", "string", nullable=True),
    ),
)

# Inbox tables stage unvalidated insert requests. A request may be delivered more than once.
INBOX_EVENTS = Table(
    "inbox_events",
    key=("request_id",),
    fields=(
        Field("request_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("customer_id", "bigint", nullable=True),
        Field("happened_at", "timestamp_ntz", nullable=True),
        Field("time_omitted", "boolean"),
        Field("payload", "string", nullable=True),
    ),
)
INBOX_ORDER_ITEMS = Table(
    "inbox_order_items",
    key=("request_id",),
    fields=(
        Field("request_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("order_id", "bigint", nullable=True),
        Field("product_id", "bigint", nullable=True),
        Field("qty", "bigint", nullable=True),
        Field("price", "decimal(18,6)", nullable=True),
        Field("discount_pct", "decimal(18,6)", nullable=True),
        Field("discount_omitted", "boolean"),
    ),
)
INBOX_RECORDS = Table(
    "inbox_records",
    key=("request_id",),
    fields=(
        Field("request_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("table_name", "string"),
        Field("body", "string", nullable=True),
    ),
)

# Listed in load order: each table comes after the tables its foreign keys reference.
RETAIL_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
PROFILE_TABLES = (PERSONS, SKILLS, PROJECTS)
RECORD_TABLES = (*RETAIL_TABLES, *PROFILE_TABLES)
STORED_TABLES = (*RETAIL_TABLES, EVENTS, *PROFILE_TABLES)

# A combined export of the stored tables from a legacy system that enforced no constraints. Each
# row populates only the columns of its source table.
LEGACY_ROWS = Table(
    "legacy_rows",
    ("row_id",),
    (
        Field("row_id", "bigint"),
        Field("table_name", "string"),
        *dict.fromkeys(
            Field(field.name, field.type, nullable=True)
            for table in STORED_TABLES
            for field in table.fields
        ),
    ),
)

TABLES = {
    table.name: table
    for table in (
        *STORED_TABLES,
        CAMPAIGN_HISTORY,
        INBOX_EVENTS,
        INBOX_ORDER_ITEMS,
        INBOX_RECORDS,
    )
}
