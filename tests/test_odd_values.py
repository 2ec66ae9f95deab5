"""Values at the edges of their types. All inputs are made up for the tests."""
import datetime
import json

import pytest
from pyspark.sql import functions as F

from starforge.functions import money
from starforge.plans import approx
from starforge.sources.feeds import read_csv_feed
from starforge.sources.schemas import ORDER_ITEMS


def test_amounts_that_do_not_fit_are_null(spark):
    df = spark.createDataFrame([(2_000_000_000, 1e25), (2, 1.5)], "q int, p double")
    amount = money.convert_currency(F.col("q") * F.col("p"), F.lit(1.0))
    assert [r[0] for r in df.select(amount).collect()] == [None, 3]
    exact = df.select("q", F.lit("99999999999999.9999").cast(money.EXACT_PRICE).alias("p")).select(
        *money.exact_line_amounts("q", "p", F.lit("5").cast("decimal(9,4)"), F.lit("1").cast(money.EXACT_PRICE)).values())
    assert exact.count() == 2 and exact.collect()


def test_csv_fields_with_quotes_and_line_breaks(spark, tmp_path):
    folder = tmp_path / "a b%20+c"
    folder.mkdir()
    names = [f.name for f in ORDER_ITEMS.fields]
    row = ['"a""b, c"', '"two\nlines"', *[" x "] * (len(names) - 2)]
    (folder / "f.csv").write_text(",".join(names) + "\n" + ",".join(row) + "\n")
    found = read_csv_feed(spark, str(folder), ORDER_ITEMS, relative_to=str(tmp_path)).collect()
    assert [tuple(r)[:3] for r in found] == [('a"b, c', "two\nlines", " x ")]
    assert found[0]["source_file"] == "a b%20+c/f.csv"
