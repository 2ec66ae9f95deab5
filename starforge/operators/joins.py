"""Joins of the star schema.

Fixed lookups (tens of rows) are broadcast. Any side whose size depends on the
data is joined without a hint: adaptive execution measures it at run time and
broadcasts it only when it is actually small, and otherwise keeps a sort-merge
join whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import fill_defaults

def attach_parent(child: DataFrame, parent: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Inner join: children without a matching parent drop out."""
    return child.join(parent, on, "inner")


def enrich_dimension(df: DataFrame, attrs: DataFrame, on: Sequence[str] | str,
                     defaults: Mapping[str, object]) -> DataFrame:
    """Left join that keeps every row; missing or NULL attributes take their defaults."""
    return fill_defaults(df.join(attrs, on, "left"), defaults)


def lookup_composite(df: DataFrame, lookup: DataFrame, keys: Sequence[str],
                     defaults: Mapping[str, object]) -> DataFrame:
    """Left join to a lookup on several exact keys; no match takes the defaults."""
    return enrich_dimension(df, lookup, list(keys), defaults)


def lookup_normalized(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str) -> DataFrame:
    """Left join on the trimmed, upper-cased key; the stored key text is unchanged."""
    joined = df.join(lookup, F.upper(F.trim(df[key])) == lookup[lookup_key], "left")
    return joined.drop(lookup[lookup_key])
