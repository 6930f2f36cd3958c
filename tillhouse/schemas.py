"""Schemas for the five source tables and the six warehouse tables that they flatten into."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
COUNT = LongType()
QUANTITY = DoubleType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCAN_PAGES = struct(
    page_id=COUNT,
    source_table=TEXT,
    scan_no=IntegerType(),
    scanned_at=TIMESTAMP,
    body=TEXT,
)
RESULT_PAGES = struct(
    page_id=COUNT, query_id=COUNT, source_table=TEXT, page_no=IntegerType(), body=TEXT
)

SOURCES = {
    "reports": struct(
        tenant_id=TEXT,
        report_id=TEXT,
        data=struct(total_sales=MONEY, total_items=COUNT),
        created_at=TIMESTAMP,
    ),
    "billing": struct(
        invoice_id=TEXT,
        tenant_id=TEXT,
        order_id=TEXT,
        payment_details=struct(method=TEXT, amount=MONEY),
        status=TEXT,
        created_at=TIMESTAMP,
    ),
    "inventory": struct(
        product_id=TEXT,
        tenant_id=TEXT,
        product_name=TEXT,
        stock_available=QUANTITY,
        last_update=TEXT,
    ),
    "orders": struct(
        order_id=TEXT,
        tenant_id=TEXT,
        user_id=TEXT,
        status=TEXT,
        items=ArrayType(struct(product_id=TEXT, price=MONEY)),
        created_at=TIMESTAMP,
    ),
    "products": struct(
        product_id=TEXT,
        tenant_id=TEXT,
        name=TEXT,
        description=TEXT,
        price=MONEY,
        created_at=TIMESTAMP,
    ),
}

# The ID column that forms each table's natural key together with tenant_id. Unlisted tables use product_id.
ID_COLUMNS = {"reports": "report_id", "billing": "invoice_id", "orders": "order_id"}
DEFAULT_ID_COLUMN = "product_id"

# The only attribute parsed as a timestamp during ingestion.
CREATED_AT = "created_at"

PRODUCT_KEY = ["tenant_id", "product_id"]
ORDER_KEY = ["tenant_id", "order_id"]
INVOICE_KEY = ["tenant_id", "invoice_id"]
CUSTOMER_KEY = ["tenant_id", "user_id"]


def get_catalog_table_name(source: str) -> str:
    """Return the catalog name of a source's nested table."""
    return f"src_{source}"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that `columns` match the `parent_columns` of a row in `parent`, unless any of `columns` is null."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    # Rejection reason logged for orphaned rows.
    reason: str = "no_parent"


@dataclass(frozen=True)
class Constraints:
    """Validation rules for a warehouse table, checked in the order of these fields."""

    not_null: tuple[str, ...] = ()
    max_chars: Mapping[str, int] = field(default_factory=dict)
    # Exclusive upper bound on each column's absolute value.
    below: Mapping[str, int | Decimal] = field(default_factory=dict)
    references: tuple[ForeignKey, ...] = ()
    # Key columns must not be null, and each key is loaded only once.
    key: tuple[str, ...] = ()
    further_keys: tuple[tuple[str, ...], ...] = ()
    # Deduplication order: among new rows that share a key, the one lowest in these columns is loaded.
    prefer_lowest: tuple[str, ...] = ()

    def all_keys(self) -> list[tuple[str, ...]]:
        return list(
            {
                frozenset(key): key for key in (self.key, *self.further_keys) if key
            }.values()
        )

    def combined_with(self, other: "Constraints") -> "Constraints":
        """Merge with `other`, so that rows must satisfy both sets of constraints."""

        def merge_limits(left: Mapping, right: Mapping) -> dict:
            return {
                **right,
                **{
                    name: min(limit, right.get(name, limit))
                    for name, limit in left.items()
                },
            }

        return Constraints(
            not_null=self.not_null + other.not_null,
            max_chars=merge_limits(self.max_chars, other.max_chars),
            below=merge_limits(self.below, other.below),
            references=self.references + other.references,
            key=self.key,
            further_keys=(*self.further_keys, *other.all_keys()),
            prefer_lowest=self.prefer_lowest or other.prefer_lowest,
        )


@dataclass(frozen=True)
class Target:
    """A warehouse table and the source that feeds it."""

    name: str
    source: str
    schema: StructType
    # Whether to deduplicate identical rows within a single load.
    distinct: bool = False
    constraints: Constraints | None = None
    # Whether any rejected row fails the table's entire load.
    strict: bool = False


REPORTS = Target(
    "Reports",
    "reports",
    struct(tenant_id=TEXT, report_id=TEXT, total_sales=MONEY, total_items=COUNT),
)
BILLING = Target(
    "Billing",
    "billing",
    struct(
        invoice_id=TEXT,
        tenant_id=TEXT,
        order_id=TEXT,
        method=TEXT,
        amount=MONEY,
        status=TEXT,
    ),
)
INVENTORY = Target(
    "Inventory",
    "inventory",
    struct(product_id=TEXT, tenant_id=TEXT, stock_available=QUANTITY, last_update=TEXT),
)
ORDERS = Target(
    "Orders", "orders", struct(order_id=TEXT, tenant_id=TEXT, user_id=TEXT, status=TEXT)
)
ORDER_PRODUCTS = Target(
    "OrderProductos", "orders", struct(order_id=TEXT, product_id=TEXT), distinct=True
)
PRODUCTS = Target(
    "Productos",
    "products",
    struct(product_id=TEXT, tenant_id=TEXT, name=TEXT, price=MONEY, description=TEXT),
)
TARGETS = (REPORTS, BILLING, INVENTORY, ORDERS, ORDER_PRODUCTS, PRODUCTS)


def keyed(target: Target) -> Target:
    """Return a copy of `target` with a natural key constraint, so that rerunning a load creates no duplicates."""
    id_column = ID_COLUMNS.get(target.source, DEFAULT_ID_COLUMN)
    key = target.schema.names if target.distinct else ["tenant_id", id_column]
    return replace(
        target,
        constraints=Constraints(key=tuple(key)).combined_with(
            target.constraints or Constraints()
        ),
    )
