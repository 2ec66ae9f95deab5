"""Estimates with stated error bounds over the order-line fact.

Each estimate is a mergeable aggregate (DataSketches HLL, Greenwald-Khanna
quantile summaries) or a Bernoulli sample, so it is computed map-side per
partition and merged, without shuffling the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.reports import UNKNOWN
from starforge.session import materialize

# log2 of the distinct-count sketch's register count: relative standard error about 0.8%,
# so six standard errors stay within 5%; small counts are kept exactly in list mode.
DISTINCT_LG_K = 14
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def daily_distinct_customers(fact: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL customers per order day (0 when all are NULL).

    The HLL sketch keeps exact lists of hashes while a day is small and
    switches to registers only for large days, so small counts carry no
    collision error; sketches of days can be unioned into weeks or months.
    """
    # The sketch passes over empty strings; with a leading mark the empty id counts like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("customer_id")), lg_k)
    return (fact.where(F.col("transaction_date").isNotNull())
            .groupBy("transaction_date")
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
                 .alias("distinct_customers_est")))


def revenue_quantiles_by_category(fact: DataFrame, dim_products: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of line net INR per product category code.

    A line counts under each distinct category code of its product in the
    dimension ('Unknown' without one). The quantile summaries merge
    map-side, so the hot categories are not gathered in one task.
    """
    codes = (dim_products.where(F.col("product_id").isNotNull())
             .select("product_id", "category_code").distinct().withColumn("_hit", F.lit(True)))
    lines = (fact.where(F.col("net_amount_inr").isNotNull()).select("product_id", "net_amount_inr")
             .join(codes, "product_id", "left")
             .select(F.when(F.col("_hit"), F.col("category_code")).otherwise(F.lit(UNKNOWN))
                     .alias("category_code"), "net_amount_inr"))
    q = F.percentile_approx("net_amount_inr", [0.5, 0.9], accuracy)
    return (lines.groupBy("category_code")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("category_code", "lines", F.col("q")[0].cast("bigint").alias("p50_inr"),
                    F.col("q")[1].cast("bigint").alias("p90_inr")))


def top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the lines with a product, with their counts.

    The per-product counts are exact: counting by product is one partial
    aggregation whose output is bounded by the catalogue, which is cheaper
    and tighter than any sketch of it. The counts are kept once and the total
    is summed from them, so the lines are read a single time.
    """
    counts = materialize(fact.where(F.col("product_id").isNotNull())
                         .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(min_share * total))
            .select("product_id", F.col("n").cast("double").alias("lines_est"),
                    (F.col("n") / F.lit(float(total))).alias("share_est")))


def sampled_revenue_estimate(fact: DataFrame, fraction: float = 0.01, seed: int | None = 17) -> DataFrame:
    """Yearly line count and net INR estimated from a Bernoulli sample of the lines.

    Each line is kept independently with probability ``fraction``; the flag is
    drawn per line and summed in the same pass, so every year with lines is
    reported, also one where no line happened to be sampled.
    """
    scale = 1.0 / fraction
    flagged = (fact.where(F.col("transaction_date").isNotNull())
               .select(F.year("transaction_date").cast("int").alias("year"), "net_amount_inr",
                       (F.rand(seed) < F.lit(fraction)).alias("_kept")))
    return (flagged.groupBy("year")
            .agg(F.count(F.when(F.col("_kept"), F.lit(1))).alias("sampled_lines"),
                 F.sum(F.when(F.col("_kept"), F.col("net_amount_inr"))).alias("_net"))
            .select("year", "sampled_lines", (F.col("sampled_lines") * scale).alias("est_lines"),
                    (F.coalesce(F.col("_net"), F.lit(0)) * scale).cast("double").alias("est_net_inr")))
