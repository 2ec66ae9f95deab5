"""Stored layers: schema merging, partition overwrites, resumable refreshes and merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import pipeline
from starforge.plans.star import Star
from starforge.sources.lake import Lake
from starforge.sources.named_tables import NamedTables


def test_evolve_schema_keeps_old_columns_as_null(spark):
    lake = Lake.for_run(spark, "test-evolve")
    lake.write(spark.createDataFrame([(1, "x")], "a int, b string"), "bronze", "t")
    stored = lake.write(spark.createDataFrame([(2, 3.5)], "a int, c double"), "bronze", "t")
    assert stored.columns == ["a", "b", "c"]
    assert [tuple(r) for r in stored.collect()] == [(2, None, 3.5)]


def test_type_change_is_an_error(spark):
    lake = Lake.for_run(spark, "test-evolve-type")
    lake.write(spark.createDataFrame([(1,)], "a int"), "bronze", "t")
    with pytest.raises(TypeError):
        lake.write(spark.createDataFrame([("1",)], "a string"), "bronze", "t")


def test_partition_overwrite_leaves_other_partitions(spark):
    lake = Lake.for_run(spark, "test-partitions")
    lake.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "gold", "t", partition_by=["k"])
    out = lake.overwrite_partitions(spark.createDataFrame([(2, "c")], "k int, v string"), "gold", "t", ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "c")]
    assert out.columns == ["k", "v"]


def test_refresh_resumes_with_the_same_load_time(spark, sf0001):
    lake = Lake.for_run(spark, "test-resume")
    as_of = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    first = pipeline.refresh(Star(spark, sf0001, as_of), lake, pipeline.ORDER_TABLES[:2])
    assert {r["table_name"] for r in first.collect()} == {"order_items"}
    # A second run on the same lake (a restart) keeps what exists and finishes the rest.
    counts = pipeline.refresh(Star(spark, sf0001), lake, pipeline.ORDER_TABLES)
    rows = {(r["layer"], r["table_name"]): r["row_count"] for r in counts.collect()}
    assert rows[("gold", "fact_order_items")] == rows[("silver", "order_items")]
    assert rows[("silver", "order_items")] <= rows[("bronze", "order_items")]
    times = lake.read("silver", "order_items").select("ingested_at", "processed_time").distinct().collect()
    assert len(times) == 1
    assert times[0][0].replace(tzinfo=None) == as_of.replace(tzinfo=None)


def test_star_refresh_counts(spark, sf0001):
    counts = pipeline.refresh(Star(spark, sf0001), Lake.for_run(spark, "test-star"), pipeline.STAR_TABLES)
    rows = {(r["layer"], r["table_name"]): r["row_count"] for r in counts.collect()}
    assert len(rows) == 16
    raw = spark.read.parquet(f"{sf0001}/products.parquet").count()
    assert rows[("gold", "dim_products")] == raw == rows[("silver", "products")]


def test_merge_by_key_matches_null_keys(spark):
    stored = spark.createDataFrame([("o1", "1", "old"), (None, "1", "old"), ("o2", "1", "keep")],
                                   "order_id string, seq string, v string")
    incoming = spark.createDataFrame([("o1", "1", "new"), (None, "1", "new"), ("o3", "1", "add")],
                                     "order_id string, seq string, v string")
    merged = pipeline.merge_by_key(stored, incoming, ["order_id", "seq"])
    assert sorted((tuple(r) for r in merged.collect()), key=str) == sorted(
        [("o1", "1", "new"), (None, "1", "new"), ("o2", "1", "keep"), ("o3", "1", "add")], key=str)


def test_upsert_twice_changes_nothing(spark, sf0001):
    star = Star(spark, sf0001, dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    tables = NamedTables(spark, "test_upsert")
    bronze = star.bronze("order_items")
    day = F.to_date(F.regexp_extract("source_file", r"/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")
    initial, increment = bronze.where(day < "2025-01-01"), bronze.where(day >= "2025-01-01")
    pipeline.initial_silver_order_items(tables, initial)
    once = pipeline.visible_silver(pipeline.upsert_silver_order_items(tables, increment)).drop("processed_time")
    a = sorted(map(tuple, once.collect()), key=str)
    twice = pipeline.visible_silver(pipeline.upsert_silver_order_items(tables, increment)).drop("processed_time")
    assert sorted(map(tuple, twice.collect()), key=str) == a
    keys = bronze.select("order_id", "item_seq").distinct().count()
    assert len(a) == keys


def test_write_sql_binds_frames(spark):
    lake = Lake.for_run(spark, "test-sql")
    brands = spark.createDataFrame([("BR1", "GRCY"), ("BR2", "XXX")], "brand_code string, category_code string")
    cats = spark.createDataFrame([("GRCY", "Grocery")], "category_code string, category_name string")
    out = lake.write_sql("""
        WITH paired AS (SELECT b.brand_code, c.category_name FROM {brands} b
                        JOIN {cats} c ON b.category_code = c.category_code)
        SELECT * FROM paired""", "gold", "pairs", brands=brands, cats=cats)
    assert [tuple(r) for r in out.collect()] == [("BR1", "Grocery")]


def test_reports_from_the_stored_star_match_the_rebuilt_one(spark, sf0001):
    from starforge.plans import reports
    from starforge.plans.star import StoredStar
    lake = Lake.for_run(spark, "test-stored-star")
    pipeline.refresh(Star(spark, sf0001), lake, pipeline.STAR_TABLES)
    stored = StoredStar(lake)
    a = sorted(map(tuple, reports.revenue_by_region_month(stored.fact(), stored.dim_customers()).collect()), key=str)
    star = Star(spark, sf0001)
    b = sorted(map(tuple, reports.revenue_by_region_month(star.fact(), star.dim_customers()).collect()), key=str)
    assert a == b


def test_rerun_with_the_same_load_time_stores_the_same_rows(spark, sf0001):
    as_of = dt.datetime(2026, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    lakes = [Lake.for_run(spark, f"test-rerun-{i}") for i in range(2)]
    for lake in lakes:
        pipeline.refresh(Star(spark, sf0001, as_of), lake, pipeline.STAR_TABLES)
    for layer, name in pipeline.STAR_TABLES:
        a, b = (lake.read(layer, name) for lake in lakes)
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (layer, name)


def test_append_merges_schemas(spark):
    lake = Lake.for_run(spark, "test-append")
    lake.write(spark.createDataFrame([(1, "x")], "a int, b string"), "bronze", "t")
    lake.append(spark.createDataFrame([(2, 0.5)], "a int, c double"), "bronze", "t")
    got = sorted(tuple(r) for r in lake.read("bronze", "t").collect())
    assert lake.read("bronze", "t").columns == ["a", "b", "c"]
    assert got == [(1, "x", None), (2, None, 0.5)]


def test_a_stopped_refresh_resumes_and_a_finished_one_is_rebuilt(spark, sf0001, monkeypatch):
    roots, build = [], pipeline.build_table

    def stop_at_gold(star, lake, layer, name):
        roots.append((layer, lake.root))
        if layer == "gold" and len(roots) <= 3:
            raise RuntimeError("stopped")
        return build(star, lake, layer, name)

    monkeypatch.setattr(pipeline, "build_table", stop_at_gold)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.refresh_order_fact(spark, sf0001)
    first = jobs.refresh_order_fact(spark, sf0001).collect()
    assert [layer for layer, _ in roots] == ["bronze", "silver", "gold", "gold"]
    assert len({root for _, root in roots}) == 1
    assert jobs.refresh_order_fact(spark, sf0001).collect() == first
    assert [layer for layer, _ in roots[4:]] == ["bronze", "silver", "gold"]
    assert len({root for _, root in roots}) == 2
