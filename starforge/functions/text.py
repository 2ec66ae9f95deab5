"""Text clean-up rules for codes, names, coupons and day names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._col import as_col


def trim_text(c) -> Column:
    """Remove outer spaces; tabs and other white space stay."""
    return F.trim(as_col(c))


def sanitize_code(c) -> Column:
    """Keep only ASCII letters and digits: ' br-07!' gives 'br07', '##' gives ''."""
    return F.regexp_replace(as_col(c), "[^A-Za-z0-9]", "")


def first_upper(c) -> Column:
    """First character upper case, the rest lower case ('MONDAY' gives 'Monday')."""
    c = as_col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def normalize_case(c, style: str) -> Column:
    """Upper, lower or first-letter-upper case; Unicode-aware, nothing trimmed."""
    c = as_col(c)
    if style == "upper":
        return F.upper(c)
    if style == "lower":
        return F.lower(c)
    if style == "title":
        return first_upper(c)
    raise ValueError(f"unknown case style {style!r}")


def remap_values(c, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive recode; other values and NULL pass through."""
    c = as_col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == F.lit(source), F.lit(target)) if out is None
               else out.when(c == F.lit(source), F.lit(target)))
    return c if out is None else out.otherwise(c)
