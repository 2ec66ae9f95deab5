"""Reports over the order-line fact and the dimensions.

Every report aggregates with built-in functions, so each shuffle carries
map-side partial aggregates rather than raw lines. Where a report joins the
fact to a dimension it first aggregates the fact down to the join key (and
the report's other grouping columns) and joins the much smaller result, so
hot keys such as a best-selling product are reduced before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import ORDER_DATE_FORMAT, month_label, parse_date, weekday_name
from starforge.functions.money import currency_key, is_priced
from starforge.operators.dedup import one_row_per_key
from starforge.operators.frames import preview_rows
from starforge.plans.gold import FACT_COLUMNS

UNKNOWN = "Unknown"


def _lines():
    return F.count(F.lit(1)).alias("lines")


def _net_inr(name: str = "net_amount_inr"):
    return F.sum("net_amount_inr").alias(name)


def _orders():
    return F.count_distinct("transaction_id").alias("orders")


def revenue_by_day(fact: DataFrame) -> DataFrame:
    """Lines, units and net INR per order day; days without lines are absent."""
    return (fact.where(F.col("date_id").isNotNull())
            .groupBy("date_id", "transaction_date")
            .agg(_lines(), F.sum("quantity").alias("units"), _net_inr()))


def _day_span(daily: DataFrame, day: str) -> DataFrame:
    span = daily.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi")).alias(day))


def rolling_7day_revenue(fact: DataFrame) -> DataFrame:
    """Every calendar day of the order span with its net INR and a trailing 7-day total.

    The daily table has one row per day of the span (bounded by the calendar,
    not by the data), so the ordered window over it runs in one small task.
    """
    daily = (fact.where(F.col("transaction_date").isNotNull())
             .groupBy(F.col("transaction_date").alias("day"))
             .agg(_lines(), F.sum("net_amount_inr").alias("net")))
    days = _day_span(daily, "day").join(daily, "day", "left")
    filled = days.select("day", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                         F.coalesce("net", F.lit(0)).cast("bigint").alias("net_amount_inr"))
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("rolling_7d_inr", F.sum("net_amount_inr").over(trailing).cast("bigint"))


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active k months later.

    Lines are first reduced to distinct (customer, month) pairs, so the
    per-customer window sees at most one row per month however many lines a
    customer has.
    """
    active = (fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("customer_id", _month_index(F.col("transaction_date")).alias("m"))
              .distinct())
    first = active.withColumn("cohort", F.min("m").over(Window.partitionBy("customer_id")))
    counts = (first.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    cohort_month = F.format_string("%04d-%02d", F.floor((F.col("cohort") - 1) / 12).cast("int"),
                                   ((F.col("cohort") - 1) % 12 + 1).cast("int"))
    return counts.select(
        cohort_month.alias("cohort_month"), F.col("month_offset").cast("int").alias("month_offset"),
        size.alias("cohort_size"), "active_customers",
        (F.col("active_customers") / size).alias("retention"))


def product_price_history(fact: DataFrame) -> DataFrame:
    """Monthly minimum, maximum and mean unit price per product and currency."""
    return (fact.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull()
                       & F.col("unit_price").isNotNull())
            .groupBy("product_id", currency_key("unit_price_currency").alias("currency"),
                     month_label("transaction_date").alias("month"))
            .agg(_lines(), F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price"), F.avg("unit_price").alias("avg_price")))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... lines, and their share of all orders."""
    sizes = (fact.where(F.col("transaction_id").isNotNull())
             .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("lines_per_order")))
    dist = sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    # One row per distinct basket size: a handful of rows.
    return dist.withColumn("order_share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


def hourly_order_profile(fact: DataFrame) -> DataFrame:
    """Lines, orders and net INR per weekday and hour of the order time (UTC clock)."""
    return (fact.where(F.col("transaction_ts").isNotNull())
            .groupBy(weekday_name("transaction_ts").alias("day_of_week"),
                     F.hour("transaction_ts").cast("int").alias("hour"))
            .agg(_lines(), _orders(), _net_inr()))


def currency_exposure_by_month(fact: DataFrame) -> DataFrame:
    """Monthly net sales per currency, in that currency and in INR."""
    return (fact.where(F.col("transaction_date").isNotNull())
            .groupBy(month_label("transaction_date").alias("month"),
                     currency_key("unit_price_currency").alias("currency"))
            .agg(_lines(), F.sum("net_amount").alias("net_amount"), _net_inr()))


def _line_categories(dim_products: DataFrame) -> DataFrame:
    return (dim_products.where(F.col("product_id").isNotNull())
            .select("product_id", "category_code").distinct())


def _attach_many(agg: DataFrame, lookup: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Left join an aggregated fact to every distinct lookup value of its key; none gives 'Unknown'.

    A key with several distinct values counts once under each, as the model asks.
    """
    matched = F.col("_hit").isNotNull()
    joined = agg.join(lookup.withColumn("_hit", F.lit(True)), key, "left")
    return joined.select(*[c for c in agg.columns], *[
        F.when(matched, F.col(v)).otherwise(F.lit(UNKNOWN)).alias(v) for v in values])


def discount_depth_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines and units per product category code and discount percentage."""
    per_product = (fact.groupBy("product_id", "discount_percent")
                   .agg(_lines(), F.sum("quantity").alias("units")))
    tagged = _attach_many(per_product, _line_categories(dim_products), "product_id", ["category_code"])
    return (tagged.groupBy("category_code", "discount_percent")
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units")))


def returns_by_product(fact: DataFrame) -> DataFrame:
    """Returned lines, units and refunded INR per product (quantity below zero)."""
    return (fact.where(F.col("quantity") < 0)
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("return_lines"),
                 (-F.sum("quantity")).cast("bigint").alias("returned_units"),
                 F.sum("net_amount_inr").alias("refund_inr")))


def channel_mix_by_month(fact: DataFrame) -> DataFrame:
    """Monthly lines, orders and net INR per channel, with the channel's share of the month's lines."""
    agg = (fact.where(F.col("transaction_date").isNotNull())
           .groupBy(month_label("transaction_date").alias("month"), "channel")
           .agg(_lines(), _orders(), _net_inr()))
    return agg.withColumn("line_share",
                          F.col("lines") / F.sum("lines").over(Window.partitionBy("month")))


def coupon_usage_by_month(fact: DataFrame) -> DataFrame:
    """Monthly share of lines with a coupon and the number of distinct cleaned codes."""
    return (fact.where(F.col("transaction_date").isNotNull())
            .groupBy(month_label("transaction_date").alias("month"))
            .agg(_lines(), F.sum("coupon_flag").cast("bigint").alias("coupon_lines"),
                 F.count_distinct("coupon_code").alias("distinct_coupons"))
            .select("month", "lines", "coupon_lines",
                    (F.col("coupon_lines") / F.col("lines")).alias("coupon_share"),
                    "distinct_coupons"))


def _top_by_revenue(agg: DataFrame, key: str, n: int) -> DataFrame:
    top = preview_rows(agg.where(F.col("revenue_inr").isNotNull()), n,
                       [F.col("revenue_inr").desc(), F.col(key).asc()])
    # The window runs over the n rows already selected.
    rank = F.row_number().over(Window.orderBy(F.col("revenue_inr").desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def top_products_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest net INR revenue, ties by product id."""
    agg = (fact.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.sum("net_amount_inr").alias("revenue_inr"), _lines()))
    return _top_by_revenue(agg, "product_id", n).select("rank", "product_id", "revenue_inr", "lines")


def top_customers_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest net INR revenue, ties by customer id."""
    agg = (fact.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.sum("net_amount_inr").alias("revenue_inr"), _orders(), _lines()))
    return _top_by_revenue(agg, "customer_id", n).select(
        "rank", "customer_id", "revenue_inr", "orders", "lines")


def order_summaries(fact: DataFrame) -> DataFrame:
    """One row per order: customer, first date, lines, units, amounts and currencies."""
    return (fact.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("transaction_date").alias("transaction_date"),
                 _lines(), F.sum("quantity").alias("units"),
                 F.sum("gross_amount").alias("gross_amount"), _net_inr(),
                 F.count_distinct(currency_key("unit_price_currency")).alias("currencies")))


def customer_order_stats(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, net INR, first and last order date and active days."""
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(_orders(), _lines(), _net_inr(),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date"),
                 F.count_distinct("transaction_date").alias("active_days")))


def weekend_vs_weekday_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and net INR split by the date dimension's weekend flag (NULL when unmatched)."""
    per_day = (fact.groupBy("date_id")
               .agg(_lines(), F.sum("net_amount_inr").alias("net"),
                    F.count("net_amount_inr").alias("valued")))
    flags = one_row_per_key(dim_date, "date_id", ["is_weekend"])
    joined = per_day.join(flags, "date_id", "left")
    return (joined.groupBy("is_weekend")
            .agg(F.sum("lines").alias("lines"), F.sum("net").alias("net_amount_inr"),
                 F.sum("valued").alias("valued"))
            .select("is_weekend", "lines", "net_amount_inr",
                    (F.col("net_amount_inr") / F.nullif(F.col("valued"), F.lit(0)))
                    .cast("double").alias("avg_line_inr")))


def revenue_by_region_month(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Monthly net INR and buyers per sales region of the customer dimension."""
    per_customer = (fact.where(F.col("transaction_date").isNotNull())
                    .groupBy("customer_id", month_label("transaction_date").alias("month"))
                    .agg(_lines(), F.sum("net_amount_inr").alias("net")))
    regions = (dim_customers.where(F.col("customer_id").isNotNull())
               .select("customer_id", "region").distinct())
    tagged = _attach_many(per_customer, regions, "customer_id", ["region"])
    return (tagged.groupBy("region", "month")
            .agg(F.sum("lines").alias("lines"), F.count("customer_id").alias("customers"),
                 F.sum("net").alias("net_amount_inr")))


def revenue_by_category_brand(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units and net INR per (category name, brand name) of the product dimension."""
    per_product = (fact.groupBy("product_id")
                   .agg(_lines(), F.sum("quantity").alias("units"), F.sum("net_amount_inr").alias("net")))
    names = (dim_products.where(F.col("product_id").isNotNull())
             .select("product_id", "category_name", "brand_name").distinct())
    tagged = _attach_many(per_product, names, "product_id", ["category_name", "brand_name"])
    return (tagged.groupBy("category_name", "brand_name")
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                 F.sum("net").alias("net_amount_inr")))


ENRICHED_COLUMNS = FACT_COLUMNS + ["region", "brand_name", "category_name", "month_name",
                                   "is_weekend"]


def enriched_order_lines(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """The fact with region, brand and category names, month name and weekend flag.

    Each dimension is first reduced to one row per key, so every fact line
    gives exactly one output row. The joins carry no hints: adaptive execution
    broadcasts a dimension that turns out small and otherwise splits the hot
    customer and product keys of the sort-merge join.
    """
    regions = one_row_per_key(dim_customers, "customer_id", ["region"])
    names = one_row_per_key(dim_products, "product_id", ["brand_name", "category_name"])
    days = one_row_per_key(dim_date, "date_id", ["month_name", "is_weekend"])
    joined = (fact.join(regions, "customer_id", "left")
              .join(names, "product_id", "left")
              .join(days, "date_id", "left"))
    return joined.select(
        *FACT_COLUMNS,
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        F.coalesce("brand_name", F.lit(UNKNOWN)).alias("brand_name"),
        F.coalesce("category_name", F.lit(UNKNOWN)).alias("category_name"),
        "month_name", "is_weekend")


def unconvertible_currency_lines(fact: DataFrame) -> DataFrame:
    """Raw currency texts of lines with no INR rate, with their lines and net amount."""
    return (fact.where(~is_priced("unit_price_currency"))
            .groupBy("unit_price_currency")
            .agg(_lines(), F.sum("net_amount").alias("net_amount")))


def preview_order_lines(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first n fact rows by order id then line number, NULLs last."""
    return preview_rows(fact, n, [F.col("transaction_id").asc_nulls_last(),
                                  F.col("seq_no").asc_nulls_last()])


def customer_order_rhythm(raw_items: DataFrame) -> DataFrame:
    """Usual and longest days between the orders of each customer, beside the days since the last one.

    Only customers with two order days or more. A customer's order days are
    merged into one list, which the calendar bounds, so any number of lines of
    one customer is reduced before the shuffle. The median is the lower one.
    """
    dated = (raw_items.select("customer_id", parse_date("dt", ORDER_DATE_FORMAT).alias("day"))
             .where(F.col("day").isNotNull() & F.col("customer_id").isNotNull()))
    latest = dated.agg(F.max("day")).first()[0]
    per_customer = (dated.groupBy("customer_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
                    .where(F.size("days") > 1))
    count = F.size("days")
    gaps = F.sort_array(F.zip_with(F.slice("days", F.lit(2), count - 1), F.slice("days", F.lit(1), count - 1),
                                   lambda later, day: F.datediff(later, day)))
    rhythm = per_customer.withColumn("gaps", gaps).select(
        "customer_id", count.cast("bigint").alias("order_days"),
        F.element_at("gaps", F.ceil(F.size("gaps") / 2).cast("int")).alias("median_gap_days"),
        F.element_at("gaps", -1).alias("longest_gap_days"), F.element_at("days", -1).alias("last_date"))
    silent = F.datediff(F.lit(latest).cast("date"), "last_date")
    return rhythm.select("*", silent.alias("silent_days"), (silent > F.col("longest_gap_days")).cast("int").alias("overdue"))


def fact_currency_mix_by_customer(fact: DataFrame) -> DataFrame:
    """Currencies of each customer and the share of lines in a currency without a rate."""
    unpriced = F.count_if(~is_priced("unit_price_currency"))
    return (fact.where(F.col("customer_id").isNotNull() & F.col("transaction_id").isNotNull())
            .groupBy("customer_id")
            .agg(_lines(), F.sort_array(F.collect_set(currency_key("unit_price_currency"))).alias("currencies"),
                 unpriced.alias("unpriced_lines"), (unpriced / F.count(F.lit(1))).alias("unpriced_share")))
