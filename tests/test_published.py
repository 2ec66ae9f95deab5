"""Named tables: replacing, publishing from landed files, the sales cube and erasures."""

import glob
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.sources.named_tables import NamedTables


def test_replacing_keeps_the_name_and_earlier_readers(spark):
    tables = NamedTables(spark, "test_replace")
    before = tables.write(spark.range(3).select("id", F.lit("a").alias("kind")), "gold", "t")
    after = tables.write(before.where("id > 0").select("id", F.lit(1.5).alias("price")), "gold", "t")
    assert before.count() == 3
    assert after.dtypes == [("id", "bigint"), ("kind", "string"), ("price", "double")]
    assert sorted(map(tuple, spark.sql("SELECT * FROM test_replace_gold.t").collect())) == [(1, None, 1.5), (2, None, 1.5)]
    with pytest.raises(TypeError, match="changes type"):
        tables.write(spark.createDataFrame([("x",)], "id string"), "gold", "t")
    stopped = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped midway"))).alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        tables.write(stopped.select(F.col("id").cast("bigint")), "gold", "t")
    assert NamedTables(spark, "test_replace").read("gold", "t").count() == 2


HEADER = "dt,order_ts,customer_id,order_id,item_seq,product_id,quantity,unit_price_currency,unit_price," \
         "discount_pct,tax_amount,channel,coupon_code\n"


def plain_cube(tables):
    """The sales cube of the stored gold tables, counted row by row."""
    def smallest(name, key, value):
        found = {}
        for row in tables.read("gold", name).where(F.col(key).isNotNull()).collect():
            found[row[key]] = min(found.get(row[key], row[value]), row[value])
        return found

    regions = smallest("dim_customers", "customer_id", "region")
    categories = smallest("dim_products", "product_id", "category_name")
    groups = defaultdict(list)
    for row in tables.read("gold", "fact_order_items").collect():
        if row.transaction_id is not None and row.transaction_date is not None:
            place = (f"{row.transaction_date:%Y-%m}", regions.get(row.customer_id, "Unknown"),
                     categories.get(row.product_id, "Unknown"))
            for kept in product([True, False], repeat=3):
                groups[tuple(v if k else None for v, k in zip(place, kept))].append(row)
    return {key: (
        len(rows), len({r.transaction_id for r in rows}), len({r.customer_id for r in rows} - {None}),
        sum(r.net_amount_inr for r in rows if r.net_amount_inr is not None)
        if any(r.net_amount_inr is not None for r in rows) else None) for key, rows in groups.items()}


def cube_rows(cube):
    return {(r.month, r.region, r.category_name): (r.lines, r.orders, r.customers, r.net_amount_inr) for r in cube.collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_sales_cube_equals_plain_counts(spark, request, folder):
    source = request.getfixturevalue(folder)
    cube = cube_rows(jobs.sales_cube(spark, source))
    assert cube == plain_cube(NamedTables(spark))
    assert spark.table("starforge_gold.sales_cube").count() == len(cube)


def test_landing_another_day_keeps_the_first(spark, tmp_path):
    schema = "response_id long, feed string, fetched_at timestamp, status int, body string"

    def land(*rows):
        table = spark.createDataFrame(rows, "id long, feed string, at string, status int, body string")
        table = table.select(F.col("id"), "feed", F.col("at").cast("timestamp"), "status", "body").toDF(
            *[c.split()[0] for c in schema.split(", ")])
        table.write.mode("overwrite").parquet(f"{tmp_path}/api_responses.parquet")
        return {(r.feed, str(r.snapshot_date)): r.response_id for r in jobs.land_api_snapshots(spark, str(tmp_path)).collect()}

    land((1, "aqi", "2025-03-01 13:30:00", 200, "{}"), (2, "aqi", "2025-03-02 13:30:00", 200, "{}"))
    landed = land((3, "aqi", "2025-03-02 19:00:00", 200, "[]"), (4, "nasa", "2025-03-01 14:28:00", 200, "{}"))
    assert landed == {("aqi", "2025-03-01"): 1, ("aqi", "2025-03-02"): 3, ("nasa", "2025-03-01"): 4}
