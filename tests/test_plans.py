"""Physical plans: scans are pruned and pushed down, the fact stays in the JVM with one shuffle."""

import re

from starforge.plans import reports
from starforge.plans.gold import FACT_COLUMNS
from starforge.plans.star import Star


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_has_one_shuffle_and_no_python(spark, sf001):
    fact = Star(spark, sf001, reuse_published=False).fact()
    plan = plan_text(fact)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan  # rates are a literal map


def test_reports_read_only_the_fields_they_use(spark, sf001):
    full_text = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(full_text)
    spark.conf.set(full_text, "10000")
    try:
        fact = Star(spark, sf001, reuse_published=False).fact("product_id", "quantity", "net_amount_inr")
        plan = plan_text(reports.returns_by_product(fact))
    finally:
        spark.conf.set(full_text, before)
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert [{f.split(":")[0] for f in scan.split(",")} for scan in scans] == [{
        "dt", "order_ts", "order_id", "item_seq", "product_id", "quantity", "unit_price", "discount_pct",
        "tax_amount", "unit_price_currency"}]


def test_some_columns_equal_the_whole_fact(spark, sf001):
    """Whatever else is read, a column has the values it has in the whole fact, corrected lines included."""
    star = Star(spark, sf001, reuse_published=False)
    whole = star.fact().cache()
    for column in ("transaction_ts", "customer_id", "coupon_flag", "unit_price", "net_amount_inr"):
        names = ["transaction_id", "seq_no", column]
        alone, expected = star.fact(*names), whole.select(*names)
        assert alone.columns == names
        assert alone.exceptAll(expected).isEmpty() and expected.exceptAll(alone).isEmpty(), column
    whole.unpersist()


def test_filter_reaches_the_scan(spark, sf001):
    star = Star(spark, sf001, reuse_published=False)
    plan = plan_text(star.silver("customers"))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_dedup_reduces_repeated_keys_before_the_shuffle(spark, sf001):
    plan = plan_text(Star(spark, sf001, reuse_published=False).silver("order_items"))
    before_shuffle = plan.split("Exchange")[1]
    assert "partial_min" in before_shuffle


def test_reports_read_a_published_star(spark, sf0001):
    from starforge import jobs
    from starforge.plans.star import published_star
    jobs.refresh_star_schema(spark, sf0001)
    assert published_star(spark, sf0001) is not None
    reused = Star(spark, sf0001)
    assert "Exchange" not in plan_text(reused.fact())
    rebuilt = Star(spark, sf0001, reuse_published=False)
    a, b = reused.fact(), rebuilt.fact()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_changed_rule_makes_the_published_star_outdated(spark, sf0001, monkeypatch):
    from starforge import jobs
    from starforge.plans.star import published_star
    from starforge.sources import lookups
    jobs.refresh_star_schema(spark, sf0001)
    monkeypatch.setattr(lookups, "CHANNEL_NAMES", {**lookups.CHANNEL_NAMES, "kiosk": "Kiosk"})
    assert published_star(spark, sf0001) is None
    monkeypatch.undo()
    assert published_star(spark, sf0001) is not None
