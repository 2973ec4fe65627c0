"""Schemas and constraints for the shop's tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ID = LongType()
COUNT_TYPE = LongType()
SMALL_INT_TYPE = ShortType()
AMOUNT_TYPE = DoubleType()
TEXT_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table definition: ordered columns, primary key and any other non-nullable columns."""

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The storage schema. Parquet has no VARCHAR(n) type, so lengths are validated before loading instead."""
        return StructType(
            [
                StructField(
                    name, TEXT_TYPE if isinstance(data_type, VarcharType) else data_type
                )
                for name, data_type in self.columns.items()
            ]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
        )

    def only(self, *names: str) -> "Table":
        """Return a copy of this definition with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def retyped(self, **column_types: DataType) -> "Table":
        """Return a copy of this definition with the given column types overridden."""
        return replace(self, columns={**self.columns, **column_types})


# Raw tables from the source database: monetary amounts are floating point and flags are integers.

ORDERS = Table(
    "raw_orders",
    {
        "order_id": ID,
        "created_at": TIMESTAMP_TYPE,
        "website_session_id": ID,
        "user_id": ID,
        "primary_product_id": ID,
        "items_purchased": SMALL_INT_TYPE,
        "price_usd": AMOUNT_TYPE,
        "cogs_usd": AMOUNT_TYPE,
    },
    key=("order_id",),
    required=("created_at", "items_purchased", "price_usd", "cogs_usd"),
)
ORDER_ITEMS = Table(
    "raw_order_items",
    {
        "order_item_id": ID,
        "created_at": TIMESTAMP_TYPE,
        "order_id": ID,
        "product_id": ID,
        "is_primary_item": SMALL_INT_TYPE,
        "price_usd": AMOUNT_TYPE,
        "cogs_usd": AMOUNT_TYPE,
    },
    key=("order_item_id",),
    required=("created_at", "is_primary_item", "price_usd", "cogs_usd"),
)
REFUNDS = Table(
    "raw_order_item_refunds",
    {
        "order_item_refund_id": ID,
        "order_item_id": ID,
        "refund_amount_usd": AMOUNT_TYPE,
        "created_at": TIMESTAMP_TYPE,
    },
    key=("order_item_refund_id",),
)
PRODUCTS = Table(
    "raw_products",
    {
        "product_id": ID,
        "created_at": TIMESTAMP_TYPE,
        "product_name": TEXT_TYPE,
        "description": TEXT_TYPE,
    },
    key=("product_id",),
    required=("created_at", "product_name"),
)
USERS = Table(
    "raw_users",
    {
        "user_id": ID,
        "first_name": TEXT_TYPE,
        "last_name": TEXT_TYPE,
        "email": TEXT_TYPE,
        "password_salt": TEXT_TYPE,
        "password_hash": TEXT_TYPE,
        "billing_street_address": TEXT_TYPE,
        "billing_city": TEXT_TYPE,
        "billing_state": TEXT_TYPE,
        "billing_postal_code": TEXT_TYPE,
        "billing_country": TEXT_TYPE,
        "shipping_street_ddress": TEXT_TYPE,
        "shipping_city": TEXT_TYPE,
        "shipping_state": TEXT_TYPE,
        "shipping_postal_code": TEXT_TYPE,
        "shipping_country": TEXT_TYPE,
        "created_at": TIMESTAMP_TYPE,
    },
    key=("user_id",),
)
EMPLOYEES = Table(
    "raw_employees",
    {
        "employee_id": ID,
        "first_name": TEXT_TYPE,
        "last_name": TEXT_TYPE,
        "department": TEXT_TYPE,
        "salary": AMOUNT_TYPE,
        "email": TEXT_TYPE,
    },
    key=("employee_id",),
)
SESSIONS = Table(
    "raw_website_sessions",
    {
        "website_session_id": ID,
        "user_id": ID,
        "is_repeat_session": SMALL_INT_TYPE,
        "utm_source": TEXT_TYPE,
        "utm_campaign": TEXT_TYPE,
        "utm_content": TEXT_TYPE,
        "device_type": TEXT_TYPE,
        "http_referer": TEXT_TYPE,
        "created_at": TIMESTAMP_TYPE,
    },
    key=("website_session_id",),
)
PAGEVIEWS = Table(
    "raw_website_pageviews",
    {
        "website_pageview_id": ID,
        "website_session_id": ID,
        "pageview_url": TEXT_TYPE,
        "created_at": TIMESTAMP_TYPE,
    },
    key=("website_pageview_id",),
)
RAW_TABLES = (
    ORDERS,
    ORDER_ITEMS,
    REFUNDS,
    PRODUCTS,
    USERS,
    EMPLOYEES,
    SESSIONS,
    PAGEVIEWS,
)

# Distinguishes the shop's tables from others in the same folder or database.
RAW_TABLE_PATTERN = "raw_*"

CREDENTIAL_COLUMNS = ("password_salt", "password_hash")

# Change data capture (CDC) feeds: each row holds the full after-image of one order item or product.

ORDER_ITEM_CHANGES = Table(
    "order_item_changes",
    {
        "change_id": ID,
        "changed_at": TIMESTAMP_TYPE,
        "is_deleted": BooleanType(),
        **ORDER_ITEMS.columns,
    },
    key=("change_id",),
)
PRODUCT_CHANGES = Table(
    "product_changes",
    {"change_id": ID, "changed_at": TIMESTAMP_TYPE, **PRODUCTS.columns},
    key=("change_id",),
)

# Strictly typed tables for the monthly load. Values that do not fit their type are rejected, never truncated.

PRICE_TYPE = DecimalType(6, 2)
PRODUCT_NAME_TYPE = VarcharType(50)

TYPED_ORDERS = ORDERS.retyped(price_usd=PRICE_TYPE, cogs_usd=PRICE_TYPE)
TYPED_ORDER_ITEMS = ORDER_ITEMS.retyped(price_usd=PRICE_TYPE, cogs_usd=PRICE_TYPE)
TYPED_PRODUCTS = PRODUCTS.retyped(product_name=PRODUCT_NAME_TYPE)
TYPED_SUMMARY = Table(
    "monthly_sales_summary",
    {
        "month": DateType(),
        "product_name": PRODUCT_NAME_TYPE,
        "total_revenue": DecimalType(12, 2),
        "order_count": COUNT_TYPE,
        "avg_order_value": DecimalType(10, 2),
        "total_items_sold": COUNT_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    key=("month", "product_name"),
    required=(
        "total_revenue",
        "order_count",
        "avg_order_value",
        "total_items_sold",
        "loaded_at",
    ),
)
