"""Declared field layouts of the six retail feeds and the API reply table.

Feeds are bound by position, not by header name. Fields typed other than
string are read as text and converted with the plain-number rules, so a bad
value becomes NULL the same way whatever the file format.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()

BRANDS = _schema(("brand_code", S), ("brand_name", S), ("category_code", S))
CATEGORIES = _schema(("category_code", S), ("category_name", S))
PRODUCTS = _schema(("product_id", S), ("sku", S), ("category_code", S), ("brand_code", S),
                   ("color", S), ("size", S), ("material", S), ("weight_grams", S),
                   ("length_cm", S), ("width_cm", D), ("height_cm", D), ("rating_count", I))
CUSTOMERS = _schema(("customer_id", S), ("phone", S), ("country_code", S), ("country", S),
                    ("state", S))
CALENDAR = _schema(("date", S), ("year", I), ("day_name", S), ("quarter", I),
                   ("week_of_year", I))
ORDER_ITEMS = _schema(*[(name, S) for name in (
    "dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
    "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
    "coupon_code")])

API_RESPONSES = _schema(("response_id", LongType()), ("feed", S), ("fetched_at", TimestampType()),
                        ("status", I), ("body", S))

FEEDS = {
    "brands": BRANDS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "calendar": CALENDAR,
    "order_items": ORDER_ITEMS,
}

LINEAGE_COLUMNS = ("source_file", "ingested_at")


def text_schema(schema: StructType) -> StructType:
    """The same field names, all as text, for reading raw files."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])
