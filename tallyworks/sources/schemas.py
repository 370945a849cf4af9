"""Input table schemas, including constraints that the file formats cannot enforce."""

from dataclasses import dataclass, replace


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        max_length: the maximum string length, in code points.
        parent: the table this foreign key references; non-null values must exist in its column
            of the same name.
        allowed: the accepted values; unrestricted if empty.
        csv_name: an alias for the column in CSV headers.
    """

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    parent: str | None = None
    allowed: tuple[str, ...] = ()
    csv_name: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and metadata.

    Attributes:
        key: the primary key columns; empty for a landing table.
        date_column: the column that determines the table's date range.
        csv_name: an alternative name for the table's CSV export.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    date_column: str | None = None
    csv_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def parents(self) -> set[str]:
        return {field.parent for field in self.fields if field.parent}


# Order statuses, shipment statuses and contracted carriers, as spelled in the source systems.
COMPLETED = "Completed"
RETURNED = "Returned"
CANCELLED = "Cancelled"
ON_TIME = "On-time"
LATE = "Late"
FAILED = "Failed"
CARRIERS = ("DHL", "FedEx", "UPS", "USPS", "Local")

SHOP_CUSTOMERS = TableSpec(
    "shop_customers",
    (
        Field("customer_id", "string", max_length=16),
        Field("signup_date", "date"),
        Field("country", "string", max_length=64),
        Field("region", "string", max_length=32),
        Field("segment", "string", max_length=32),
    ),
    key=("customer_id",),
    date_column="signup_date",
    csv_name="customers",
)

SHOP_PRODUCTS = TableSpec(
    "shop_products",
    (
        Field("product_id", "string", max_length=16),
        Field("product_name", "string", max_length=64),
        Field("category", "string", max_length=32),
        Field("unit_cost", "decimal(10,2)"),
        Field("unit_price", "decimal(10,2)"),
    ),
    key=("product_id",),
    csv_name="products",
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    (
        Field("order_id", "string", max_length=16),
        Field("order_date", "date"),
        Field(
            "customer_id",
            "string",
            required=False,
            max_length=16,
            parent="shop_customers",
        ),
        Field("channel", "string", max_length=32),
        Field("status", "string", max_length=16),
    ),
    key=("order_id",),
    date_column="order_date",
    csv_name="orders",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_item_id", "bigint"),
        Field(
            "order_id", "string", required=False, max_length=16, parent="shop_orders"
        ),
        Field(
            "product_id",
            "string",
            required=False,
            max_length=16,
            parent="shop_products",
        ),
        Field("quantity", "int"),
        Field("unit_price", "decimal(10,2)"),
        Field("unit_cost", "decimal(10,2)"),
        Field("gross_revenue", "decimal(12,2)"),
        Field("cost", "decimal(12,2)"),
        Field("gross_profit", "decimal(12,2)"),
    ),
    key=("order_item_id",),
)

DAILY_FUNNEL = TableSpec(
    "daily_funnel",
    (
        Field("funnel_date", "date", csv_name="date"),
        Field("channel", "string", max_length=32),
        Field("sessions", "int"),
        Field("add_to_cart", "int"),
        Field("checkout", "int"),
        Field("purchases", "int"),
    ),
    key=("funnel_date", "channel"),
    date_column="funnel_date",
)

ORDER_FILES = TableSpec(
    "order_files",
    (
        Field("file_id", "bigint"),
        Field("file_name", "string"),
        Field("received_at", "timestamp_ntz"),
        Field("content", "string"),
    ),
    key=("file_id",),
)

SUBSCRIBERS = TableSpec(
    "subscribers",
    (
        Field("customer_id", "string", max_length=16),
        Field("signup_date", "date"),
        Field("country", "string", max_length=8),
        Field("acq_channel", "string", max_length=32),
        Field("plan", "string", max_length=16),
        Field("monthly_price", "decimal(10,2)"),
    ),
    key=("customer_id",),
    date_column="signup_date",
    csv_name="customers",
)

PAYMENTS = TableSpec(
    "payments",
    (
        Field("transaction_id", "bigint"),
        Field(
            "customer_id", "string", required=False, max_length=16, parent="subscribers"
        ),
        Field("transaction_date", "date"),
        Field("plan", "string", max_length=16),
        Field("amount", "decimal(10,2)"),
        Field("charge_type", "string", max_length=32, csv_name="type"),
    ),
    key=("transaction_id",),
    date_column="transaction_date",
    csv_name="transactions",
)

ACQUISITION_SPEND = TableSpec(
    "acquisition_spend",
    (
        Field("spend_id", "bigint"),
        Field("acq_channel", "string", required=False, max_length=32),
        Field("spend_date", "date"),
        Field("amount", "decimal(18,2)"),
    ),
    key=("spend_id",),
    date_column="spend_date",
)

WAREHOUSES = TableSpec(
    "warehouses",
    (
        Field("warehouse_id", "string", max_length=16),
        Field("warehouse_city", "string", max_length=64),
        Field("region", "string", max_length=32),
        Field("processing_sla_days", "int"),
    ),
    key=("warehouse_id",),
)

SHIPMENTS = TableSpec(
    "shipments",
    (
        Field("shipment_id", "string", max_length=16),
        Field("order_id", "string", max_length=16),
        Field("order_date", "date"),
        Field("ship_date", "date"),
        Field("delivery_date", "date", required=False),
        Field("warehouse_id", "string", max_length=16),
        Field("warehouse_city", "string", max_length=64),
        Field("region", "string", max_length=32),
        Field("carrier", "string", max_length=32),
        Field("product_line", "string", max_length=32),
        Field("processing_days", "decimal(8,2)"),
        Field("transit_days", "decimal(8,2)"),
        Field("total_days", "decimal(8,2)"),
        Field("shipping_cost", "decimal(10,2)"),
        Field("status", "string", max_length=16, allowed=(ON_TIME, LATE, FAILED)),
    ),
    key=("shipment_id",),
    date_column="order_date",
)

# Columns that are timestamps in the raw feed and dates in the curated table.
FEED_TIMESTAMP_COLUMNS = ("ship_date", "delivery_date")
# Metadata columns added at ingestion: the arrival sequence number and the load timestamp.
ARRIVAL_COLUMNS = ("ingest_seq", "load_timestamp")


def _to_raw_field(field: Field) -> Field:
    raw_type = "timestamp_ntz" if field.name in FEED_TIMESTAMP_COLUMNS else field.type
    return replace(field, type=raw_type, required=False, allowed=())


SHIPMENTS_RAW = TableSpec(
    "shipments_raw",
    (
        Field("ingest_seq", "bigint"),
        *map(_to_raw_field, SHIPMENTS.fields),
        Field("load_timestamp", "timestamp_ntz"),
    ),
    date_column="order_date",
)

SHOP_TABLES = (ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_CUSTOMERS, DAILY_FUNNEL)
SUBSCRIPTION_TABLES = (PAYMENTS, SUBSCRIBERS)
FULFILMENT_TABLES = (SHIPMENTS, SHIPMENTS_RAW)
SALES_STAR_TABLES = (ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_CUSTOMERS)
