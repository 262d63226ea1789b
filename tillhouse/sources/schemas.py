"""Schemas for all input and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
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
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()


class SchemaError(ValueError):
    """Raised when an input does not match its expected schema."""


def columns(**types: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Select the expected columns from ``df``; raise if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name}: expected {field.dataType.simpleString()}, "
        f"found {actual_types.get(field.name, 'no such column')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(expected.names)


LOCATION_COLUMNS = ("market", "country", "state", "city")
LINE_KEY = ("order_id", "line_num")
DATE_COLUMNS = ("order_date", "ship_date")
# Sort key that puts feed messages in send order, regardless of arrival order.
MESSAGE_ORDER_COLUMNS = ("sent_at", "message_id")
# Warehouse data types for the four amount columns of an order line.
AMOUNT_TYPES = {
    "sales": DecimalType(18, 4),
    "discount": DecimalType(4, 2),
    "profit": DecimalType(10, 2),
    "shipping_cost": DecimalType(18, 4),
}
# Metadata columns that the exporter adds for its own use.
EXPORTER_COLUMNS = ("weeknum", "fiscal_year", "record_count")
# The descriptive columns of an order line, in export column order.
DESCRIPTIVE_COLUMNS = (
    "ship_mode",
    "order_priority",
    "customer_id",
    "customer_name",
    "segment",
    "market",
    "market2",
    "region",
    "country",
    "state",
    "city",
    "product_id",
    "product_name",
    "category",
    "sub_category",
)

ORDER_LINES = columns(
    row_id=LONG,
    order_id=TEXT,
    **dict.fromkeys(DATE_COLUMNS, TEXT),
    **dict.fromkeys(DESCRIPTIVE_COLUMNS, TEXT),
    quantity=INT,
    **dict.fromkeys(AMOUNT_TYPES, DOUBLE),
    **dict.fromkeys(EXPORTER_COLUMNS, INT),
)
STAGING = columns(
    row_id=LONG,
    order_id=TEXT,
    **dict.fromkeys(DATE_COLUMNS, DATE),
    **dict.fromkeys(DESCRIPTIVE_COLUMNS, TEXT),
    quantity=INT,
    **dict.fromkeys(AMOUNT_TYPES, DOUBLE),
    delivery_time=INT,
)
EXPORT_FILE = columns(file_name=TEXT, line_no=LONG, raw_text=TEXT)
ORDER_FEED = columns(
    message_id=LONG,
    sent_at=TimestampType(),
    order_id=TEXT,
    line_num=INT,
    **dict.fromkeys(DATE_COLUMNS, DATE),
    **dict.fromkeys(DESCRIPTIVE_COLUMNS, TEXT),
    quantity=INT,
    **AMOUNT_TYPES,
)
REPAIRED_LINES = columns(
    repair_id=LONG,
    order_id=TEXT,
    line_num=INT,
    **dict.fromkeys(DATE_COLUMNS, TEXT),
    **dict.fromkeys(DESCRIPTIVE_COLUMNS, TEXT),
    quantity=INT,
    **dict.fromkeys(AMOUNT_TYPES, DOUBLE),
)

WH_LOCATION = columns(
    location_key=LONG,
    market=TEXT,
    market2=TEXT,
    country=TEXT,
    state=TEXT,
    region=TEXT,
    city=TEXT,
)
WH_PRODUCT = columns(
    product_key=LONG,
    product_id=TEXT,
    product_name=TEXT,
    sub_category=TEXT,
    category=TEXT,
    segment=TEXT,
)
WH_CUSTOMER = columns(customer_key=LONG, customer_id=TEXT, customer_name=TEXT)
WH_DATE = columns(
    date_key=LONG,
    full_date=DATE,
    year=INT,
    month=INT,
    quarter=INT,
    month_name=TEXT,
    day_name=TEXT,
    day_of_week=INT,
    is_weekend=BOOLEAN,
)
WH_FACT = columns(
    fact_key=LONG,
    order_id=TEXT,
    location_key=LONG,
    product_key=LONG,
    customer_key=LONG,
    order_date_key=LONG,
    ship_date_key=LONG,
    order_date=DATE,
    quantity=INT,
    sales=AMOUNT_TYPES["sales"],
    discount=AMOUNT_TYPES["discount"],
    order_priority=TEXT,
    ship_date=DATE,
    shipping_cost=AMOUNT_TYPES["shipping_cost"],
    ship_mode=TEXT,
    delivery_time=INT,
    line_num=INT,
    profit=AMOUNT_TYPES["profit"],
)

WAREHOUSE_TABLES = {
    "wh_location": WH_LOCATION,
    "wh_product": WH_PRODUCT,
    "wh_customer": WH_CUSTOMER,
    "wh_date": WH_DATE,
    "wh_fact": WH_FACT,
}
