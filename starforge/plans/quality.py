"""Load checks and data-quality reports over raw feeds, silver tables and the star."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import dates, numbers
from starforge.functions.money import is_priced
from starforge.functions.text import remap_values
from starforge.operators.dedup import duplicate_keys, table_shape
from starforge.plans.gold import lookup_region
from starforge.plans.silver import clean_order_fields
from starforge.sources.lookups import CATEGORY_ALIASES, NOT_AVAILABLE

RAW_ORDER_COLUMNS = ["dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id",
                     "quantity", "unit_price_currency", "unit_price", "discount_pct",
                     "tax_amount", "channel", "coupon_code", "source_file"]
# Order-line fields that are parsed, in the order reasons are reported.
PARSED_ORDER_FIELDS = ["dt", "order_ts", "item_seq", "quantity", "unit_price", "discount_pct",
                       "tax_amount"]


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, one row per table."""
    shapes = [table_shape(df, name) for name, df in tables.items()]
    out = shapes[0]
    for shape in shapes[1:]:
        out = out.unionByName(shape)
    return out


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of one table.

    The table is unpivoted to (column, value) once and counted per distinct
    pair with map-side partial aggregation, instead of one distinct aggregate
    per column (which would replicate every row once per column).
    """
    cols = df.columns
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in cols])).alias("cell")).select("cell.*")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    return per_column.select(F.lit(name).alias("table_name"), "column_name",
                             F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
                             "distinct_count")


def feed_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every table.

    An empty table still reports its columns, with zero counts.
    """
    out = None
    for name, df in tables.items():
        prof = column_profile(df, name)
        # Every column of a non-empty table sees all its rows; an empty table has no
        # profile rows, so its columns are listed from the schema with zero counts.
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        full = (names.join(prof, "column_name", "left")
                .select(F.lit(name).alias("table_name"), "column_name",
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                          for c in ("row_count", "null_count", "distinct_count")]))
        out = full if out is None else out.unionByName(full)
    return out


def duplicate_order_item_keys(raw_items: DataFrame) -> DataFrame:
    """Raw (order_id, item_seq) text pairs found in more than one row."""
    return duplicate_keys(raw_items, ["order_id", "item_seq"])


def duplicate_customer_ids(silver_customers: DataFrame) -> DataFrame:
    """Customer ids held by more than one cleaned customer row."""
    return duplicate_keys(silver_customers, ["customer_id"])


def duplicate_product_ids(raw_products: DataFrame) -> DataFrame:
    """Non-NULL product ids found in more than one product-feed row."""
    return duplicate_keys(raw_products.where(F.col("product_id").isNotNull()), ["product_id"])


def distinct_brand_categories(raw_brands: DataFrame) -> DataFrame:
    """Brand category codes after alias mapping, before any deduplication."""
    return raw_brands.select(
        remap_values("category_code", CATEGORY_ALIASES).alias("category_code")).distinct()


def products_missing_names(dim_products: DataFrame) -> DataFrame:
    """Product dimension rows whose brand or category name was not found."""
    missing = (F.col("brand_name") == NOT_AVAILABLE) | (F.col("category_name") == NOT_AVAILABLE)
    return dim_products.where(missing).select(
        "product_id", "brand_code", "category_code", "brand_name", "category_name")


def customers_unmapped_region(dim_customers: DataFrame) -> DataFrame:
    """(country, state) pairs outside the region table, with customer rows and distinct ids."""
    return (dim_customers.where(lookup_region("country", "state").isNull())
            .groupBy("country", "state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_distinct("customer_id").alias("distinct_ids")))


def fact_orphan_keys(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """Fact lines whose customer, product or date key is NULL or missing from its dimension."""
    out = None
    for label, key, dim in (("customer", "customer_id", dim_customers),
                            ("product", "product_id", dim_products),
                            ("date", "date_id", dim_date)):
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
        known = dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_known", F.lit(True))
        tagged = per_key.join(known, key, "left")
        orphan = F.col("_known").isNull()
        row = tagged.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("lines"))), F.lit(0)).cast("bigint").alias("orphan_lines"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("lines"))), F.lit(0)).cast("bigint")
            .alias("null_key_lines"),
            F.count(F.when(orphan & F.col(key).isNotNull(), F.lit(1))).alias("orphan_keys"))
        row = row.select(F.lit(label).alias("dimension"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def late_order_lines(raw_items: DataFrame) -> DataFrame:
    """Lines and orders by days between the order date and the landing folder's date."""
    late = F.datediff(dates.landing_date("source_file"),
                      dates.parse_date("dt", dates.ORDER_DATE_FORMAT)).cast("int")
    return (raw_items.where(dates.parse_date("dt", dates.ORDER_DATE_FORMAT).isNotNull())
            .groupBy(late.alias("days_late"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")))


def quarantine_reasons(raw_items: DataFrame) -> Column:
    """The checks that each raw line fails, in a fixed order; empty for a good line."""
    parsed = clean_order_fields(raw_items)
    checks = [F.when(F.col("order_id").isNull(), F.lit("order_id"))]
    checks += [F.when(F.col(c).isNotNull() & parsed[c].isNull(), F.lit(c)) for c in PARSED_ORDER_FIELDS]
    checks += [F.when(~is_priced("unit_price_currency"), F.lit("currency"))]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine_order_items(raw_items: DataFrame) -> DataFrame:
    """Raw lines lacking an order id, with unparsable fields or an unpriced currency.

    ``reasons`` names the failed checks in a fixed order; lines passing every
    check are absent. Nothing is deduplicated.
    """
    return (raw_items.select(*RAW_ORDER_COLUMNS, quarantine_reasons(raw_items).alias("reasons"))
            .where(F.size("reasons") > 0))


def _failures(df: DataFrame, table: str, parsed: Mapping[str, Column]) -> DataFrame:
    cells = F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 (F.col(c).isNotNull() & p.isNull()).alias("failed"))
        for c, p in parsed.items()]), lambda x: x["failed"])
    return (df.select(F.explode(cells).alias("cell"))
            .groupBy(F.col("cell.column_name").alias("column_name"),
                     F.col("cell.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "occurrences"))


def parse_failures_by_column(raw_items: DataFrame, raw_products_text: DataFrame) -> DataFrame:
    """Raw texts that failed to parse, per table and column, with their occurrences.

    ``raw_products_text`` is the product feed with every field still text.
    """
    order_parsed = {c: p for c, p in clean_order_fields(raw_items).items() if c in PARSED_ORDER_FIELDS}
    product_parsed = {
        "weight_grams": numbers.parse_measure("weight_grams", "g"),
        "length_cm": numbers.parse_decimal_comma("length_cm"),
        "width_cm": numbers.parse_double("width_cm"),
        "height_cm": numbers.parse_double("height_cm"),
        "rating_count": numbers.parse_int("rating_count"),
    }
    return _failures(raw_items, "order_items", order_parsed).unionByName(
        _failures(raw_products_text, "products", product_parsed))


ORDER_PAYLOAD = ["dt", "order_ts", "customer_id", "product_id", "quantity", "unit_price_currency",
                 "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code"]


def order_key_conflicts(raw_items: DataFrame) -> DataFrame:
    """Raw order-line keys landed more than once, split into exact repeats and conflicts.

    Per repeated raw (order_id, item_seq): rows, distinct payloads (the 11
    business fields compared exactly, NULL as a value), distinct landing files,
    the first and last landing file, and ``kind``: 'repeat' when every row
    carries the same payload, 'conflict' when they differ (a correction or a
    clash, where the choice of surviving row matters). One aggregation on the
    key, partially aggregated before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in ORDER_PAYLOAD])
    # Equal rows are merged first, so the second step sees each payload and file of a key once.
    per_row = (raw_items.groupBy("order_id", "item_seq", F.sha2(F.to_json(payload), 256).alias("payload"),
                                 "source_file").agg(F.count(F.lit(1)).alias("rows")))
    per_key = (per_row.groupBy("order_id", "item_seq")
               .agg(F.sum("rows").alias("rows"),
                    F.count_distinct("payload").alias("payloads"),
                    F.count_distinct("source_file").alias("files"),
                    F.min("source_file").alias("first_file"),
                    F.max("source_file").alias("last_file")))
    return (per_key.where(F.col("rows") > 1)
            .withColumn("kind", F.when(F.col("payloads") > 1, F.lit("conflict")).otherwise(F.lit("repeat"))))
