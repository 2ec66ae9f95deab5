"""Silver layer: cleaned, typed and (where the model needs it) deduplicated feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import dates, numbers, text
from starforge.operators.dedup import deduplicate
from starforge.operators.frames import fill_defaults, require_keys, with_processed_time
from starforge.sources.lookups import (CATEGORY_ALIASES, CHANNEL_NAMES, MATERIAL_FIXES,
                                       QUANTITY_WORDS)

LINEAGE = ["source_file", "ingested_at"]


def silver_brands(bronze: DataFrame) -> DataFrame:
    """Trim names, keep only letters and digits of codes in upper case, map category aliases.

    One row per cleaned code, so 'br07!', ' br07' and 'BR-07' become one brand 'BR07'.
    """
    cleaned = bronze.select(
        F.upper(text.sanitize_code("brand_code")).alias("brand_code"),
        text.trim_text("brand_name").alias("brand_name"),
        text.remap_values("category_code", CATEGORY_ALIASES).alias("category_code"),
        *LINEAGE)
    return deduplicate(cleaned, ["brand_code"])


def silver_categories(bronze: DataFrame) -> DataFrame:
    """Upper-case codes (not trimmed), then one row per code."""
    cleaned = bronze.withColumn("category_code", F.upper("category_code"))
    return deduplicate(cleaned, ["category_code"])


def silver_products(bronze: DataFrame) -> DataFrame:
    """Repair weight, length, code case, material spellings and rating counts; drop nothing."""
    return bronze.select(
        "product_id", "sku",
        F.upper("category_code").alias("category_code"),
        F.upper("brand_code").alias("brand_code"),
        "color", "size",
        text.remap_values("material", MATERIAL_FIXES).alias("material"),
        numbers.parse_measure("weight_grams", "g").alias("weight_grams"),
        numbers.parse_decimal_comma("length_cm").alias("length_cm"),
        "width_cm", "height_cm",
        numbers.repair_sign("rating_count", 0).alias("rating_count"),
        *LINEAGE)


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Drop rows without an id and fill missing phones with 'N/A'; no deduplication."""
    return fill_defaults(require_keys(bronze, ["customer_id"]), {"phone": "N/A"})


def silver_calendar(bronze: DataFrame) -> DataFrame:
    """Parse dates day-first, keep one row per date, label quarters and weeks.

    The year, quarter, week and day name are trusted from the feed; a label
    with any NULL part is NULL.
    """
    parsed = bronze.withColumn("date", dates.parse_date("date", dates.CALENDAR_DATE_FORMAT))
    one = deduplicate(parsed, ["date"])
    return one.select(
        "date", "year",
        text.normalize_case("day_name", "title").alias("day_name"),
        dates.period_label("Q", F.col("quarter"), F.col("year")).alias("quarter"),
        dates.period_label("Week", numbers.repair_sign(F.col("week_of_year")),
                           F.col("year")).alias("week"),
        *LINEAGE)


ORDER_KEY = ["order_id", "item_seq"]


def clean_order_fields(df: DataFrame) -> dict:
    """Typed and normalised order-line fields from their raw text, for the columns that ``df`` has."""
    fields = {
        "dt": dates.parse_date("dt", dates.ORDER_DATE_FORMAT),
        "order_ts": dates.parse_timestamp("order_ts"),
        "item_seq": numbers.parse_int("item_seq"),
        "quantity": numbers.parse_quantity("quantity", QUANTITY_WORDS),
        "unit_price": numbers.parse_price("unit_price", "$"),
        "discount_pct": numbers.parse_percent("discount_pct"),
        "tax_amount": numbers.scrub_number("tax_amount"),
        "coupon_code": F.lower(text.trim_text("coupon_code")),
        "channel": text.remap_values("channel", CHANNEL_NAMES),
    }
    return {name: value for name, value in fields.items() if name in df.columns}


def silver_order_items(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Deduplicate on the raw (order_id, item_seq) text, then type and normalise.

    '1' and '01' stay separate keys because the comparison is on raw text.
    One shuffle on the key; every other step is a projection fused into it.
    """
    one = deduplicate(bronze, ORDER_KEY)
    typed = one.withColumns(clean_order_fields(one))
    return with_processed_time(typed, as_of)


BUILDERS = {
    "brands": silver_brands,
    "categories": silver_categories,
    "products": silver_products,
    "customers": silver_customers,
    "calendar": silver_calendar,
}
