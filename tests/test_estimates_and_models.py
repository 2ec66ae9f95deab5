"""Estimates within their stated bounds, and the models' outputs are well formed."""

import math

from pyspark.sql import functions as F

from starforge.plans import approx
from starforge.plans.star import Star


def test_distinct_customer_estimates_within_five_percent(spark, sf001):
    fact = Star(spark, sf001).fact()
    est = {r[0]: r[1] for r in approx.daily_distinct_customers(fact).collect()}
    exact = {r[0]: r[1] for r in fact.where(F.col("transaction_date").isNotNull())
             .groupBy("transaction_date").agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    star = Star(spark, sf001)
    fact, dim = star.fact(), star.dim_products()
    got = {r["category_code"]: r for r in approx.revenue_quantiles_by_category(fact, dim).collect()}
    codes = dim.select("product_id", "category_code").distinct()
    lines = (fact.where(F.col("net_amount_inr").isNotNull()).join(codes, "product_id", "left")
             .select(F.coalesce("category_code", F.lit("Unknown")).alias("c"), "net_amount_inr"))
    values = {}
    for r in lines.collect():
        values.setdefault(r["c"], []).append(r["net_amount_inr"])
    for code, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50_inr"), (0.9, "p90_inr")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[code][col]]
            assert any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks)


def test_top_products_threshold(spark, sf001):
    fact = Star(spark, sf001).fact()
    got = {r["product_id"]: r["lines_est"] for r in approx.top_products(fact).collect()}
    counts = {r[0]: r[1] for r in fact.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    total = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * total} == set(got)


def test_market_price_monthly_against_readings(spark, sf001):
    from starforge import jobs
    readings = jobs.market_price_readings(spark, sf001).collect()
    monthly = {(r["commodity"], r["variety"], r["month"]): r for r in jobs.market_price_monthly(spark, sf001).collect()}
    groups = {}
    for r in readings:
        groups.setdefault((r["commodity"], r["variety"], r["snapshot_date"].strftime("%Y-%m")), []).append(r)
    assert set(groups) == set(monthly)
    for key, rows in groups.items():
        got = monthly[key]
        assert got["readings"] == len(rows)
        full = {(r["state"], r["district"], r["market"]) for r in rows
                if None not in (r["state"], r["district"], r["market"])}
        assert got["markets"] == len(full)
        modal = sorted(r["modal_price"] for r in rows if r["modal_price"] is not None)
        if modal:
            assert modal[0] <= got["median_modal_price"] <= modal[-1]
            assert abs(got["avg_modal_price"] - sum(modal) / len(modal)) < 1e-6 * max(1.0, abs(modal[-1]))


def test_sampled_estimate_reports_every_year(spark, sf001):
    fact = Star(spark, sf001).fact()
    got = {r["year"]: r for r in approx.sampled_revenue_estimate(fact).collect()}
    years = {r[0] for r in fact.where(F.col("transaction_date").isNotNull())
             .select(F.year("transaction_date")).distinct().collect()}
    assert set(got) == years
    total = fact.where(F.col("transaction_date").isNotNull()).count()
    sampled = sum(r["sampled_lines"] for r in got.values())
    assert abs(sampled - 0.01 * total) < 6 * (0.01 * total) ** 0.5 + 1
    # a year with only a handful of lines still appears, usually with nothing sampled
    tiny = fact.where(F.col("transaction_date").isNotNull()).limit(3)
    out = approx.sampled_revenue_estimate(tiny).collect()
    assert len(out) >= 1
