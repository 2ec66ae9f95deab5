"""Frame operators and joins on small hand-made tables."""

from pyspark.sql import functions as F

from starforge.operators import dedup, frames, joins
from starforge.sources.lookups import rate_table, region_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_project_require_fill_and_cast(spark):
    df = spark.createDataFrame([("1", None, " x"), (None, "2.5", "y"), ("3", "n/a", None)],
                               "a string, b string, c string")
    assert frames.project_columns(df, {"c": "see", "a": "ay"}).columns == ["see", "ay"]
    assert rows(frames.require_keys(df, ["a"]).select("a")) == [("1",), ("3",)]
    assert rows(frames.fill_defaults(df, {"c": "none"}).select("c")) == [(" x",), ("none",), ("y",)]
    typed = frames.cast_columns(df, {"a": "int", "b": "double"})
    assert rows(typed.select("a", "b")) == sorted([(1, None), (None, 2.5), (3, None)], key=str)


def test_preview_and_shapes(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    assert [r[0] for r in frames.preview_rows(df, 2, [F.col("v")]).collect()] == [1, 2]
    assert tuple(dedup.table_shape(df, "t").first()) == ("t", 3, 1)
    assert rows(dedup.distinct_values(df.union(df), "v")) == [(1,), (2,), (3,)]


def test_parent_and_enrich(spark):
    brands = spark.createDataFrame([("B1", "C1"), ("B2", "C9")], "brand string, cat string")
    cats = spark.createDataFrame([("C1", "Cat one")], "cat string, cat_name string")
    paired = joins.attach_parent(brands, cats, "cat")
    assert rows(paired.select("brand", "cat_name")) == [("B1", "Cat one")]
    products = spark.createDataFrame([("P1", "B1"), ("P2", "B2"), ("P3", None)], "p string, brand string")
    out = joins.enrich_dimension(products, paired.select("brand", "cat_name"), "brand",
                                 {"cat_name": "Not Available"})
    assert rows(out.select("p", "cat_name")) == [("P1", "Cat one"), ("P2", "Not Available"),
                                                 ("P3", "Not Available")]


def test_lookups_by_composite_and_normalised_keys(spark):
    customers = spark.createDataFrame([("Australia", "WA"), ("United States", "WA"), ("India", None)],
                                      "country string, state string")
    out = joins.lookup_composite(customers, region_table(spark), ["country", "state"], {"region": "Other"})
    assert rows(out.select("country", "region")) == [("Australia", "West"), ("India", "Other"),
                                                      ("United States", "Other")]
    lines = spark.createDataFrame([(" usd ",), ("EUR",), (None,)], "unit_price_currency string")
    rated = joins.lookup_normalized(lines, rate_table(spark), "unit_price_currency", "currency")
    assert rows(rated) == sorted([(" usd ", 88.29), ("EUR", None), (None, None)], key=str)
