"""Every job with a SQL statement of its result agrees with DuckDB, on sf0.01 and on the odd rows."""

import pytest

from frame_compare import diff, duckdb_views
from starforge import jobs
from starforge.plans import duckdb_sql

PAIRS = {
    "gold_fact_order_items": (jobs.gold_fact_order_items, duckdb_sql.GOLD_FACT_ORDER_ITEMS_SQL),
    "gold_fact_order_items_exact": (jobs.gold_fact_order_items_exact,
                                    duckdb_sql.GOLD_FACT_ORDER_ITEMS_EXACT_SQL),
    "revenue_by_day": (jobs.revenue_by_day, duckdb_sql.REVENUE_BY_DAY_SQL),
    "rolling_7day_revenue": (jobs.rolling_7day_revenue, duckdb_sql.ROLLING_7DAY_REVENUE_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, duckdb_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "product_price_history": (jobs.product_price_history, duckdb_sql.PRODUCT_PRICE_HISTORY_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, duckdb_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    "hourly_order_profile": (jobs.hourly_order_profile, duckdb_sql.HOURLY_ORDER_PROFILE_SQL),
    "currency_exposure_by_month": (jobs.currency_exposure_by_month, duckdb_sql.CURRENCY_EXPOSURE_BY_MONTH_SQL),
    "discount_depth_by_category": (jobs.discount_depth_by_category, duckdb_sql.DISCOUNT_DEPTH_BY_CATEGORY_SQL),
    "returns_by_product": (jobs.returns_by_product, duckdb_sql.RETURNS_BY_PRODUCT_SQL),
    "channel_mix_by_month": (jobs.channel_mix_by_month, duckdb_sql.CHANNEL_MIX_BY_MONTH_SQL),
    "coupon_usage_by_month": (jobs.coupon_usage_by_month, duckdb_sql.COUPON_USAGE_BY_MONTH_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, duckdb_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, duckdb_sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "order_summaries": (jobs.order_summaries, duckdb_sql.ORDER_SUMMARIES_SQL),
    "customer_order_stats": (jobs.customer_order_stats, duckdb_sql.CUSTOMER_ORDER_STATS_SQL),
    "weekend_vs_weekday_revenue": (jobs.weekend_vs_weekday_revenue, duckdb_sql.WEEKEND_VS_WEEKDAY_REVENUE_SQL),
    "revenue_by_region_month": (jobs.revenue_by_region_month, duckdb_sql.REVENUE_BY_REGION_MONTH_SQL),
    "revenue_by_category_brand": (jobs.revenue_by_category_brand, duckdb_sql.REVENUE_BY_CATEGORY_BRAND_SQL),
    "unconvertible_currency_lines": (jobs.unconvertible_currency_lines,
                                     duckdb_sql.UNCONVERTIBLE_CURRENCY_LINES_SQL),
    "preview_order_lines": (jobs.preview_order_lines, duckdb_sql.PREVIEW_ORDER_LINES_SQL),
    "fact_orphan_keys": (jobs.fact_orphan_keys, duckdb_sql.FACT_ORPHAN_KEYS_SQL),
    "products_missing_names": (jobs.products_missing_names, duckdb_sql.PRODUCTS_MISSING_NAMES_SQL),
    "customers_unmapped_region": (jobs.customers_unmapped_region, duckdb_sql.CUSTOMERS_UNMAPPED_REGION_SQL),
    "duplicate_order_item_keys": (jobs.duplicate_order_item_keys, duckdb_sql.DUPLICATE_ORDER_ITEM_KEYS_SQL),
    "duplicate_customer_ids": (jobs.duplicate_customer_ids, duckdb_sql.DUPLICATE_CUSTOMER_IDS_SQL),
    "duplicate_product_ids": (jobs.duplicate_product_ids, duckdb_sql.DUPLICATE_PRODUCT_IDS_SQL),
    "distinct_brand_categories": (jobs.distinct_brand_categories, duckdb_sql.DISTINCT_BRAND_CATEGORIES_SQL),
    "table_shapes": (jobs.table_shapes, duckdb_sql.TABLE_SHAPES_SQL),
    "late_order_lines": (jobs.late_order_lines, duckdb_sql.LATE_ORDER_LINES_SQL),
    "quarantine_order_items": (jobs.quarantine_order_items, duckdb_sql.QUARANTINE_ORDER_ITEMS_SQL),
    "parse_failures_by_column": (jobs.parse_failures_by_column, duckdb_sql.PARSE_FAILURES_BY_COLUMN_SQL),
    "validate_api_responses": (jobs.validate_api_responses, duckdb_sql.VALIDATE_API_RESPONSES_SQL),
    "api_snapshot_keys": (jobs.api_snapshot_keys, duckdb_sql.API_SNAPSHOT_KEYS_SQL),
    "land_api_snapshots": (jobs.land_api_snapshots, duckdb_sql.LAND_API_SNAPSHOTS_SQL),
    "api_feed_daily_status": (jobs.api_feed_daily_status, duckdb_sql.API_FEED_DAILY_STATUS_SQL),
    "api_snapshot_gaps": (jobs.api_snapshot_gaps, duckdb_sql.API_SNAPSHOT_GAPS_SQL),
    "air_quality_readings": (jobs.air_quality_readings, duckdb_sql.AIR_QUALITY_READINGS_SQL),
    "air_quality_city_daily": (jobs.air_quality_city_daily, duckdb_sql.AIR_QUALITY_CITY_DAILY_SQL),
    "market_price_readings": (jobs.market_price_readings, duckdb_sql.MARKET_PRICE_READINGS_SQL),
    "astronomy_picture_catalog": (jobs.astronomy_picture_catalog, duckdb_sql.ASTRONOMY_PICTURE_CATALOG_SQL),
    "frequent_product_pairs": (jobs.frequent_product_pairs, duckdb_sql.FREQUENT_PRODUCT_PAIRS_SQL),
    "price_outlier_lines": (jobs.price_outlier_lines, duckdb_sql.PRICE_OUTLIER_LINES_SQL),
    "order_key_conflicts": (jobs.order_key_conflicts, duckdb_sql.ORDER_KEY_CONFLICTS_SQL),
    "snapshot_document_stats": (jobs.snapshot_document_stats, duckdb_sql.SNAPSHOT_DOCUMENT_STATS_SQL),
    "customer_identity_groups": (jobs.customer_identity_groups, duckdb_sql.CUSTOMER_IDENTITY_GROUPS_SQL),
    "product_copurchase_clusters": (jobs.product_copurchase_clusters,
                                    duckdb_sql.PRODUCT_COPURCHASE_CLUSTERS_SQL),
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_views(sf001)


@pytest.fixture(scope="module")
def duck_odd(spark, odd):
    # Some odd rows share a key and differ in every field. Any of them may stand for the key;
    # SQL and the stored fact keep the same one, so the reports are run over the stored fact.
    jobs.refresh_star_schema(spark, odd)
    return duckdb_views(odd)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_sf001(spark, sf001, duck_sf001, name):
    job, sql = PAIRS[name]
    assert diff(job(spark, sf001), duck_sf001, sql) == []


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    job, sql = PAIRS[name]
    assert diff(job(spark, odd), duck_odd, sql) == []
