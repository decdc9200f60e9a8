"""The declared schema of every input table. All columns are nullable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


ITEM_SCHEMA = _struct(name=STRING, quantity=INT, unit_price=DOUBLE, note=STRING)

ORDERS_SCHEMA = _struct(
    order_id=STRING,
    cpf=STRING,
    customer_id=STRING,
    customer_name=STRING,
    delivery_address_city=STRING,
    delivery_address_country=STRING,
    delivery_address_district=STRING,
    delivery_address_external_id=STRING,
    delivery_address_latitude=DOUBLE,
    delivery_address_longitude=DOUBLE,
    delivery_address_state=STRING,
    delivery_address_zip_code=STRING,
    items=ArrayType(ITEM_SCHEMA),
    merchant_id=STRING,
    merchant_latitude=DOUBLE,
    merchant_longitude=DOUBLE,
    merchant_timezone=STRING,
    order_created_at=TIMESTAMP,
    order_scheduled=BOOLEAN,
    order_total_amount=DOUBLE,
    origin_platform=STRING,
    order_scheduled_date=TIMESTAMP,
)

CONSUMERS_SCHEMA = _struct(
    customer_id=STRING,
    language=STRING,
    created_at=TIMESTAMP,
    active=BOOLEAN,
    customer_name=STRING,
    customer_phone_area=STRING,
    customer_phone_number=STRING,
)

MERCHANTS_SCHEMA = _struct(
    id=STRING,
    created_at=TIMESTAMP,
    enabled=BOOLEAN,
    price_range=INT,
    average_ticket=DOUBLE,
    delivery_time=DOUBLE,
    minimum_order_value=DOUBLE,
    merchant_zip_code=STRING,
    merchant_city=STRING,
    merchant_state=STRING,
    merchant_country=STRING,
)

ASSIGNMENTS_SCHEMA = _struct(customer_id=STRING, is_target=STRING)

OFFERS_SCHEMA = _struct(
    offer_id=BIGINT,
    offer_name=STRING,
    kind=STRING,
    amount=DOUBLE,
    min_order_amount=DOUBLE,
    validity_hours=INT,
)

SENDS_SCHEMA = _struct(
    coupon_id=BIGINT,
    customer_id=STRING,
    offer_id=BIGINT,
    channel=STRING,
    sent_at=TIMESTAMP,
    logged_at=TIMESTAMP,
)

REDEMPTIONS_SCHEMA = _struct(
    redemption_id=BIGINT,
    coupon_id=BIGINT,
    customer_id=STRING,
    order_id=STRING,
    used_at=TIMESTAMP,
    discount_amount=DOUBLE,
    logged_at=TIMESTAMP,
)

ORDER_FEED_SCHEMA = _struct(
    line_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, line=STRING
)

CSV_FEED_SCHEMA = _struct(
    line_id=BIGINT, dataset=STRING, file_name=STRING, received_at=TIMESTAMP, line=STRING
)

TABLE_SCHEMAS = {
    "food_orders": ORDERS_SCHEMA,
    "consumers": CONSUMERS_SCHEMA,
    "merchants": MERCHANTS_SCHEMA,
    "ab_assignments": ASSIGNMENTS_SCHEMA,
    "coupon_offers": OFFERS_SCHEMA,
    "coupon_sends": SENDS_SCHEMA,
    "coupon_redemptions": REDEMPTIONS_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "csv_feed": CSV_FEED_SCHEMA,
}

# Tables required to evaluate any campaign.
CORE_TABLES = ("food_orders", "consumers", "merchants", "ab_assignments")


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df``, or raise ValueError if a column declared for table ``name`` is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in TABLE_SCHEMAS[name]
        if actual_types.get(field.name, "").replace("timestamp_ntz", "timestamp")
        != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df
