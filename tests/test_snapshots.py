"""Validation, storage keys and landing of stored API replies."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from starforge.session import prepare_session

# Every reply below is made up for the test, including the broken and cut-off bodies.
SCHEMA = "response_id bigint, feed string, fetched_at timestamp, status int, body string"


def replies(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_long_documents_reach_python_in_small_batches(spark):
    @F.pandas_udf("int")
    def batch_rows(bodies: pd.Series) -> pd.Series:
        return pd.Series(len(bodies), index=bodies.index)

    rows_of_batch = batch_rows(F.repeat(F.lit("x"), F.lit(20_000) + F.col("id").cast("int") % 10))
    prepare_session(spark)
    most = spark.range(0, 4000, 1, 1).select(rows_of_batch.alias("n")).agg(F.max("n")).first()[0]
    assert most * 20_000 <= 20 << 20
