"""Frame-level projections, filters and stamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import parse_double, parse_int
from starforge.sources.feeds import load_time


def project_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select, reorder and rename to a published layout (``{source: target}`` or a name list)."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    return df.select(*[F.col(f"`{name}`") for name in mapping])


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL key; blank strings stay. Written as a filter Parquet can push down."""
    cond = None
    for key in keys:
        cond = F.col(key).isNotNull() if cond is None else cond & F.col(key).isNotNull()
    return df if cond is None else df.where(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a per-column constant, keeping column order."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value))
                           for name, value in defaults.items()})


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Convert text columns to declared types.

    By default int and double columns need plain-number text and anything else
    becomes NULL; ``strict`` uses an ANSI cast that fails the job on bad text.
    """
    out = {}
    for name, dtype in types.items():
        c = F.col(name)
        if strict:
            out[name] = c.cast(dtype)
        elif dtype == "int":
            out[name] = parse_int(c)
        elif dtype == "double":
            out[name] = parse_double(c)
        else:
            out[name] = c.try_cast(dtype)
    return df.withColumns(out)


def with_processed_time(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Stamp every row with one processing time."""
    return df.withColumn("processed_time", load_time(as_of))


def preview_rows(df: DataFrame, n: int, order_by: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (any ``n`` rows without one).

    Spark plans ``orderBy`` + ``limit`` as a per-partition top-n followed by a
    single merge of n rows per partition, so no full sort or shuffle of the table.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
