"""Runnable jobs: each takes a session and a folder of raw feed tables.

``source_dir`` holds one Parquet table per feed (``order_items.parquet``,
``products.parquet``, ...). Jobs of a bronze, silver or gold table replace the
rows of the table of that name and return them read back; their files are under
the cluster's shared folder (``spark.checkpoint.dir``). Report jobs return a
lazily planned DataFrame built straight from the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import month_label
from starforge.plans import (analytics, approx, feed_documents, landing, pipeline, published, quality,
                             recommendations, reports, snapshots)
from starforge.plans import gold
from starforge.plans.star import RAW_TABLES, Star, feeds_fingerprint
from starforge.sources.lake import Lake
from starforge.sources.named_tables import NamedTables


def _stored(spark, source_dir, layer, name) -> DataFrame:
    return pipeline.store_table(Star(spark, source_dir), NamedTables(spark), layer, name)


# -- bronze, silver, gold ---------------------------------------------------------------------

def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines exactly as landed, with landing file and load time; stored as bronze."""
    return _stored(spark, source_dir, "bronze", "order_items")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product feed with width, height and rating count typed; stored as bronze."""
    return _stored(spark, source_dir, "bronze", "products")


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer feed as text with lineage; stored as bronze."""
    return _stored(spark, source_dir, "bronze", "customers")


def bronze_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand feed as text with lineage; stored as bronze."""
    return _stored(spark, source_dir, "bronze", "brands")


def bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category feed as text with lineage; stored as bronze."""
    return _stored(spark, source_dir, "bronze", "categories")


def bronze_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar feed with year, quarter and week typed; stored as bronze."""
    return _stored(spark, source_dir, "bronze", "calendar")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed, normalised order line per raw key; stored as silver from stored bronze."""
    return _stored(spark, source_dir, "silver", "order_items")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with weights, lengths, codes, materials and rating counts repaired."""
    return _stored(spark, source_dir, "silver", "products")


def silver_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned brand per code, category aliases mapped."""
    return _stored(spark, source_dir, "silver", "brands")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One category per upper-cased code."""
    return _stored(spark, source_dir, "silver", "categories")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with an id, missing phones filled."""
    return _stored(spark, source_dir, "silver", "customers")


def silver_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """One calendar row per day-first date, with quarter and week labels."""
    return _stored(spark, source_dir, "silver", "calendar")


def gold_fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact in INR, built bronze -> silver -> gold and row-count checked."""
    return _stored(spark, source_dir, "gold", "fact_order_items")


def gold_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with brand and category names."""
    return _stored(spark, source_dir, "gold", "dim_products")


def gold_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with sales region."""
    return _stored(spark, source_dir, "gold", "dim_customers")


def gold_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension with integer key, month name and weekend flag."""
    return _stored(spark, source_dir, "gold", "dim_date")


def gold_fact_order_items_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with exact decimal money, stored as its own gold table."""
    fact = gold.exact_fact_from_bronze(Star(spark, source_dir).bronze("order_items"))
    return Lake.for_run(spark, "gold_fact_order_items_exact").write(
        fact, "gold", "fact_order_items_exact")


def _refresh(spark, source_dir, job, tables, publish=False) -> DataFrame:
    """Build ``tables`` in a new lake, or complete the one that a stopped run of the same job left for these feeds."""
    star = Star(spark, source_dir, reuse_published=False)
    built_from = feeds_fingerprint(spark, source_dir)
    lake = Lake.open_run(spark, job, built_from)
    counts = pipeline.refresh(star, lake, tables)
    lake.close_run(job, built_from)
    if publish and feeds_fingerprint(spark, source_dir) == built_from:  # else a feed changed meanwhile
        lake.publish(built_from)
    return counts


def refresh_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all 16 tables in dependency order; row count per stored table.

    The finished star is published for these exact feed files, so later
    reports read its gold tables instead of rebuilding them.
    """
    return _refresh(spark, source_dir, "refresh_star_schema", pipeline.STAR_TABLES, publish=True)


def refresh_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the 13 dimension-side tables; row count per stored table."""
    return _refresh(spark, source_dir, "refresh_dimensions", pipeline.DIMENSION_TABLES)


def refresh_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold order tables; row count per stored table."""
    return _refresh(spark, source_dir, "refresh_order_fact", pipeline.ORDER_TABLES)


# -- API replies ------------------------------------------------------------------------------

def validate_api_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored reply with its verdict: accepted, http_status or invalid_json."""
    return snapshots.validate_responses(Star(spark, source_dir).responses())


def api_snapshot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated storage key of each reply."""
    return snapshots.snapshot_keys(Star(spark, source_dir).responses())


def land_api_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the latest accepted document per feed and day; rejects set aside.

    All landings from one folder of replies share a store: one replaces the days it lands and keeps the others.
    """
    return snapshots.land_snapshots(Star(spark, source_dir).responses(), Lake.lasting(spark, "snapshots", source_dir))


def api_feed_daily_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetches, acceptances and rejects per feed and day."""
    return snapshots.feed_daily_status(Star(spark, source_dir).responses())


def api_snapshot_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed-days without an accepted reply, to fetch again."""
    return snapshots.snapshot_gaps(Star(spark, source_dir).responses())


def air_quality_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per station reading of the landed air-quality documents."""
    return feed_documents.air_quality_readings(
        snapshots.latest_accepted(Star(spark, source_dir).responses()))


def air_quality_city_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily readings, stations and mean level per city and pollutant."""
    return feed_documents.air_quality_city_daily(air_quality_readings(spark, source_dir))


def market_price_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per market and commodity price of the landed market documents."""
    return feed_documents.market_price_readings(
        snapshots.latest_accepted(Star(spark, source_dir).responses()))


def astronomy_picture_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per landed picture-of-the-day document."""
    return feed_documents.astronomy_picture_catalog(
        snapshots.latest_accepted(Star(spark, source_dir).responses()))


# -- reports over the star --------------------------------------------------------------------

def _fact(spark, source_dir, *columns: str) -> DataFrame:
    return Star(spark, source_dir).fact(*columns)


def revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and net INR per order day."""
    fact = _fact(spark, source_dir, "date_id", "transaction_date", "quantity", "net_amount_inr")
    return reports.revenue_by_day(fact)


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net INR per calendar day with a trailing seven-day total."""
    return reports.rolling_7day_revenue(_fact(spark, source_dir, "transaction_date", "net_amount_inr"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order-month cohort buying k months later."""
    return reports.customer_cohort_retention(_fact(spark, source_dir, "customer_id", "transaction_date"))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price range and mean per product and currency."""
    fact = _fact(spark, source_dir, "product_id", "transaction_date", "unit_price", "unit_price_currency")
    return reports.product_price_history(fact)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of lines."""
    return reports.basket_size_distribution(_fact(spark, source_dir, "transaction_id"))


def hourly_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders and net INR by weekday and hour."""
    fact = _fact(spark, source_dir, "transaction_ts", "transaction_id", "net_amount_inr")
    return reports.hourly_order_profile(fact)


def currency_exposure_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales per currency, in the currency and in INR."""
    fact = _fact(spark, source_dir, "transaction_date", "unit_price_currency", "net_amount", "net_amount_inr")
    return reports.currency_exposure_by_month(fact)


def discount_depth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units per category code and discount percentage."""
    star = Star(spark, source_dir)
    fact = star.fact("product_id", "discount_percent", "quantity")
    return reports.discount_depth_by_category(fact, star.dim_products())


def returns_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines, units and refunded INR per product."""
    return reports.returns_by_product(_fact(spark, source_dir, "product_id", "quantity", "net_amount_inr"))


def channel_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lines, orders, net INR and line share per channel."""
    fact = _fact(spark, source_dir, "transaction_date", "channel", "transaction_id", "net_amount_inr")
    return reports.channel_mix_by_month(fact)


def coupon_usage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly coupon share of lines and distinct codes used."""
    fact = _fact(spark, source_dir, "transaction_date", "coupon_flag", "coupon_code")
    return reports.coupon_usage_by_month(fact)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest net INR."""
    return reports.top_products_by_revenue(_fact(spark, source_dir, "product_id", "net_amount_inr"))


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest net INR."""
    fact = _fact(spark, source_dir, "customer_id", "transaction_id", "net_amount_inr")
    return reports.top_customers_by_revenue(fact)


def order_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per order."""
    fact = _fact(spark, source_dir, "transaction_id", "customer_id", "transaction_date", "quantity",
                 "gross_amount", "unit_price_currency", "net_amount_inr")
    return reports.order_summaries(fact)


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, spend and activity dates per customer."""
    fact = _fact(spark, source_dir, "customer_id", "transaction_id", "transaction_date", "net_amount_inr")
    return reports.customer_order_stats(fact)


def weekend_vs_weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and net INR split by the date dimension's weekend flag."""
    star = Star(spark, source_dir)
    return reports.weekend_vs_weekday_revenue(star.fact("date_id", "net_amount_inr"), star.dim_date())


def revenue_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net INR and buyers per sales region."""
    star = Star(spark, source_dir)
    fact = star.fact("customer_id", "transaction_date", "net_amount_inr")
    return reports.revenue_by_region_month(fact, star.dim_customers())


def revenue_by_category_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net INR per category and brand name."""
    star = Star(spark, source_dir)
    fact = star.fact("product_id", "quantity", "net_amount_inr")
    return reports.revenue_by_category_brand(fact, star.dim_products())


def enriched_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The denormalised fact, stored partitioned by month of the order date."""
    star = Star(spark, source_dir)
    enriched = reports.enriched_order_lines(star.fact(), star.dim_customers(), star.dim_products(),
                                            star.dim_date())
    return pipeline.write_partitioned(Lake.for_run(spark, "enriched_order_lines"), enriched, "gold",
                                      "enriched_order_lines", month_label("transaction_date"), "month")


def unconvertible_currency_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency texts that leave lines without an INR value."""
    fact = _fact(spark, source_dir, "unit_price_currency", "net_amount")
    return reports.unconvertible_currency_lines(fact)


def preview_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 fact rows by order id and line number."""
    return reports.preview_order_lines(_fact(spark, source_dir))


# -- data quality -----------------------------------------------------------------------------

def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of each raw table."""
    star = Star(spark, source_dir)
    return quality.table_shapes({name: star.raw(name) for name in RAW_TABLES})


def feed_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw column."""
    star = Star(spark, source_dir)
    return quality.feed_null_profile({name: star.raw(name) for name in RAW_TABLES})


def duplicate_order_item_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order-line keys found more than once."""
    return quality.duplicate_order_item_keys(Star(spark, source_dir).feed("order_items"))


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids held more than once after cleaning."""
    return quality.duplicate_customer_ids(Star(spark, source_dir).silver("customers"))


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids found more than once in the feed."""
    return quality.duplicate_product_ids(Star(spark, source_dir).feed("products"))


def distinct_brand_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand category codes left after alias mapping."""
    return quality.distinct_brand_categories(Star(spark, source_dir).feed("brands"))


def products_missing_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension rows whose brand or category name was not found."""
    return quality.products_missing_names(Star(spark, source_dir).dim_products())


def customers_unmapped_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country/state pairs outside the region table."""
    return quality.customers_unmapped_region(Star(spark, source_dir).dim_customers())


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines whose customer, product or date key the dimensions lack."""
    star = Star(spark, source_dir)
    fact = star.fact("customer_id", "product_id", "date_id")
    return quality.fact_orphan_keys(fact, star.dim_customers(), star.dim_products(), star.dim_date())


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and orders by days between order date and landing date."""
    return quality.late_order_lines(Star(spark, source_dir).feed("order_items"))


def quarantine_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined raw lines, stored in a side table and read back."""
    held = quality.quarantine_order_items(Star(spark, source_dir).feed("order_items"))
    return Lake.for_run(spark, "quarantine_order_items").write(held, "quarantine", "order_items")


def parse_failures_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw texts that failed to parse, per table and column."""
    star = Star(spark, source_dir)
    products = star.raw("products")
    products_text = products.select(*[products[c].cast("string").alias(c) for c in products.columns])
    return quality.parse_failures_by_column(star.feed("order_items"), products_text)


# -- estimates and models ---------------------------------------------------------------------

def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per day (sketch, within 5%)."""
    return approx.daily_distinct_customers(_fact(spark, source_dir, "transaction_date", "customer_id"))


def approx_revenue_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of line INR per category."""
    star = Star(spark, source_dir)
    fact = star.fact("product_id", "net_amount_inr")
    return approx.revenue_quantiles_by_category(fact, star.dim_products())


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 1% of lines, with their counts."""
    return approx.top_products(_fact(spark, source_dir, "product_id"))


def sampled_revenue_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly lines and net INR estimated from a 1% Bernoulli sample."""
    return approx.sampled_revenue_estimate(_fact(spark, source_dir, "transaction_date", "net_amount_inr"))


def frequent_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return analytics.frequent_product_pairs(_fact(spark, source_dir, "transaction_id", "product_id"))


def product_copurchase_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of products linked by frequent co-purchase."""
    return analytics.product_copurchase_clusters(_fact(spark, source_dir, "transaction_id", "product_id"))


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked through shared phone numbers."""
    return analytics.customer_identity_groups(Star(spark, source_dir).silver("customers"))


def price_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines priced more than five MADs from the product's median INR price."""
    fact = _fact(spark, source_dir, "transaction_id", "seq_no", "product_id", "unit_price",
                 "unit_price_currency")
    return analytics.price_outlier_lines(fact)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and INR spend."""
    fact = _fact(spark, source_dir, "customer_id", "transaction_id", "transaction_date", "net_amount_inr")
    return analytics.customer_segments(fact)


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net INR forecast for the four weeks after the last order."""
    return analytics.daily_revenue_forecast(_fact(spark, source_dir, "transaction_date", "net_amount_inr"))


def coupon_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's modelled chance of using a coupon."""
    fact = _fact(spark, source_dir, "transaction_id", "channel", "unit_price_currency", "transaction_ts",
                 "coupon_flag")
    return analytics.coupon_propensity_model(fact)


# -- further reports --------------------------------------------------------------------------

def order_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated raw order-line keys, exact repeats versus conflicting payloads."""
    return quality.order_key_conflicts(Star(spark, source_dir).feed("order_items"))


def market_price_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly market counts and price spread per commodity and variety."""
    return feed_documents.market_price_monthly(market_price_readings(spark, source_dir))


def snapshot_document_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly document counts, sizes and record counts per feed."""
    return feed_documents.snapshot_document_stats(
        snapshots.latest_accepted(Star(spark, source_dir).responses()))


def api_fetch_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes each feed was fetched after its daily schedule, per feed and month."""
    return snapshots.fetch_delays(Star(spark, source_dir).responses())


def market_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each market's commodity prices beside those of the previous reading."""
    return feed_documents.market_price_changes(market_price_readings(spark, source_dir))


def landing_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, repeated and quarantined rows of each landed order file."""
    return landing.landing_file_report(Star(spark, source_dir).feed("order_items"))


def revenue_by_landing_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and net INR per order month by how many days late they landed."""
    return landing.revenue_by_landing_lag(Star(spark, source_dir).feed("order_items"))


def customer_order_rhythm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usual days between each customer's orders, and how long the customer has been silent."""
    return reports.customer_order_rhythm(Star(spark, source_dir).feed("order_items"))


def fact_currency_mix_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies and share of unpriced lines per customer."""
    return reports.fact_currency_mix_by_customer(
        _fact(spark, source_dir, "customer_id", "transaction_id", "unit_price_currency"))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, buyers and net INR per month, region and category, with all subtotals; a stored gold table."""
    star, tables = Star(spark, source_dir), NamedTables(spark)
    tables.write(star.fact(), "gold", "fact_order_items")
    tables.write(star.dim_customers(), "gold", "dim_customers")
    tables.write(star.dim_products(), "gold", "dim_products")
    return published.sales_cube(tables)


def order_feed_profile_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of the order feed per landing month and year, from stored summaries."""
    return published.feed_profile(NamedTables(spark), Star(spark, source_dir).feed("order_items"))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten products per customer that others often buy together with the customer's own."""
    return recommendations.recommend_products(_fact(spark, source_dir, "customer_id", "transaction_id", "product_id"))
