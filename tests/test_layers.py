"""Stored bronze, silver and gold tables agree with DuckDB on every column but load and processing times."""

import pytest

from frame_compare import diff, duckdb_views
from starforge import jobs
from starforge.plans import duckdb_sql

TIMES = ["ingested_at", "processed_time"]

LAYERS = {
    "bronze_products": (jobs.bronze_products, duckdb_sql.BRONZE_PRODUCTS_TYPED_SQL, True),
    "bronze_calendar": (jobs.bronze_calendar, duckdb_sql.BRONZE_CALENDAR_TYPED_SQL, True),
    "silver_products": (jobs.silver_products, duckdb_sql.SILVER_PRODUCTS_CLEAN_SQL, True),
    "silver_customers": (jobs.silver_customers, duckdb_sql.SILVER_CUSTOMERS_CLEAN_SQL, True),
    "silver_brands": (jobs.silver_brands, duckdb_sql.SILVER_BRANDS_CLEAN_SQL, True),
    "silver_categories": (jobs.silver_categories, duckdb_sql.SILVER_CATEGORIES_CLEAN_SQL, True),
    "silver_calendar": (jobs.silver_calendar, duckdb_sql.SILVER_CALENDAR_CLEAN_SQL, True),
    "gold_dim_date": (jobs.gold_dim_date, duckdb_sql.GOLD_DIM_DATE_CLEAN_SQL, True),
    "gold_dim_customers": (jobs.gold_dim_customers, duckdb_sql.GOLD_DIM_CUSTOMERS_CLEAN_SQL, True),
    "gold_dim_products": (jobs.gold_dim_products, duckdb_sql.GOLD_DIM_PRODUCTS_CLEAN_SQL, True),
    # order lines keep their landing file, which is a column of the feed itself
    "silver_order_items": (jobs.silver_order_items, duckdb_sql.SILVER_ORDER_ITEMS_CLEAN_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LAYERS))
def test_layer_matches_sql(spark, data_root, name, folder):
    job, sql, drop_file = LAYERS[name]
    path = f"{data_root}/{folder}"
    out = job(spark, path).drop(*TIMES)
    if drop_file:
        out = out.drop("source_file")
    assert diff(out, duckdb_views(path), sql) == []
