"""Deduplication and key profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key value, NULL keys forming one group of their own.

    The surviving row is the smallest by ``order_by`` (default: all non-key
    columns in schema order), so reruns and any partitioning keep the same row.
    Written as ``min(struct(...))`` grouped by the key: a single shuffle on the
    key with map-side partial aggregation, so repeated or hot keys are reduced
    before they are shuffled. Both sides of it sort by key; a hash of the key
    leads, because ids that begin alike are slow to compare.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    order = list(order_by) if order_by else others
    rest = [c for c in others if c not in order]
    picked = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(F.min(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.`{c}`").alias(c) for c in others]) \
        .select(*df.columns)


def one_row_per_key(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Reduce a lookup to one row per non-NULL key (any one of its rows' values).

    Joining to the result keeps one output row per probing row even when the
    lookup repeats keys.
    """
    values = list(values)
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(F.struct(*values)).alias("_v"))
            .select(key, *[F.col(f"_v.`{v}`").alias(v) for v in values]))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values found in more than one row, with their row counts (NULL is a value)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included."""
    return df.select(column).distinct()


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, row count and number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))
