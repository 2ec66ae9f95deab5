"""0/1 flags stored as int."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._col import as_col


def presence_flag(c) -> Column:
    """1 when the value is not NULL (an empty text counts), else 0."""
    return as_col(c).isNotNull().cast("int")


def membership_flag(c, values: Iterable) -> Column:
    """1 when the value is one of ``values``, else 0, also for NULL."""
    return F.when(as_col(c).isin(list(values)), 1).otherwise(0).cast("int")
