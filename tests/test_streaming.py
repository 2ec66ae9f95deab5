"""Streaming ingestion from hand-written landing files, with a restart between two waves."""

import csv
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from starforge.plans import gold, silver
from starforge.sources.feeds import read_csv_feed
from starforge.sources.schemas import ORDER_ITEMS
from starforge.streaming import order_items as streams

FIELDS = [f.name for f in ORDER_ITEMS.fields]

# Made-up order lines for the test, with a repeated key, a correction and padding.
WAVE_1 = {
    "landing/order_items/2024/01/01/batch-a.csv": [
        ["2024-01-01", "2024-01-01 10:00:00", "C1", "ORD1", "1", "P1", "2", "INR", "$10.00", "5%", "tax 1.00", "web", " SAVE10 "],
        ["2024-01-01", "2024-01-01 10:00:00", "C1", "ORD1", "1", "P1", "2", "INR", "$10.00", "5%", "tax 1.00", "web", " SAVE10 "],
        ["2024-01-01", "01-01-2024 11:30", "C2", "ORD2", "01", "P2", "Two", "usd", "3.5", "0", "12,50", "app", ""],
    ],
}
WAVE_2 = {
    "landing/order_items/2024/02/15/batch-b.csv": [
        ["2024-01-01", "2024-01-01 10:00:00", "C1", "ORD1", "1", "P1", "3", "INR", "9.00", "0%", "0", "web", ""],
        ["2024-01-01", "2024-01-01 10:45:00", "C1", "ORD1", "2", "P3", "1", "EUR", "4.00", "10%", "n/a", "store", "x,y"],
    ],
}


def land(root, files):
    for rel, rows in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(FIELDS)
            w.writerows(rows)


def test_bronze_and_fact_streams_resume_exactly(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    root = os.path.join(base, "landing-root")
    glob = f"{root}/landing/order_items"
    paths = {k: os.path.join(base, k) for k in ("bronze", "bronze_ck", "fact", "fact_ck", "hour", "hour_ck")}
    for wave in (WAVE_1, WAVE_2):
        land(root, wave)
        streams.stream_bronze(streams.landing_stream(spark, glob, root), paths["bronze"], paths["bronze_ck"])
        streams.stream_fact(streams.landing_stream(spark, glob, root), paths["fact"], paths["fact_ck"])
        streams.stream_hourly_revenue(streams.landing_stream(spark, glob, root), paths["hour"], paths["hour_ck"])

    bronze = spark.read.parquet(paths["bronze"])
    assert bronze.count() == 5
    assert set(r[0] for r in bronze.select("source_file").distinct().collect()) == set(WAVE_1) | set(WAVE_2)
    assert bronze.where(F.col("coupon_code") == " SAVE10 ").count() == 2

    fact = spark.read.parquet(paths["fact"])
    keys = [(r["transaction_id"], r["seq_no"]) for r in fact.collect()]
    assert len(keys) == 3  # ORD1/1 once across both waves, ORD2/01 and ORD1/2
    batch = spark.createDataFrame([r for w in (WAVE_1, WAVE_2) for rs in w.values() for r in rs],
                                  ", ".join(f"{c} string" for c in FIELDS)).withColumn("source_file", F.lit("x"))
    expected = gold.gold_fact_order_items(silver.silver_order_items(batch.withColumn("ingested_at", F.current_timestamp())))
    assert expected.count() == 3

    hours = {r["hour_start"]: (r["lines"], r["net_amount_inr"]) for r in spark.read.parquet(paths["hour"]).collect()}
    by_hour = {}
    for r in fact.collect():
        if r["transaction_ts"] is None:
            continue
        h = r["transaction_ts"].replace(minute=0, second=0)
        n, s = by_hour.get(h, (0, None))
        v = r["net_amount_inr"]
        by_hour[h] = (n + 1, s if v is None else (v if s is None else s + v))
    assert hours == by_hour


def test_csv_feed_binds_by_position(spark):
    base = tempfile.mkdtemp(prefix="feed-test-")
    land(base, {"landing/order_items/2024/01/01/f.csv": WAVE_1["landing/order_items/2024/01/01/batch-a.csv"]})
    df = read_csv_feed(spark, f"{base}/landing/order_items/*/*/*/*.csv", ORDER_ITEMS, relative_to=base)
    rows = df.collect()
    assert df.columns == FIELDS + ["source_file"]
    assert rows[0]["coupon_code"] == " SAVE10 "
    assert rows[0]["source_file"] == "landing/order_items/2024/01/01/f.csv"
