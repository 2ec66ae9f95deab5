"""Parsers for numbers landed as dirty text.

Spark's casts trim white space and accept forms such as '1e5' or 'NaN', so each
parser first checks that the text is a plain number with an anchored pattern
(``\\z`` so that a trailing newline does not match) and only then casts it.
Text that is not a plain number becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._col import as_col
from starforge.functions.text import remap_values

# Optional minus sign and digits.
PLAIN_INT = r"^-?[0-9]+\z"
# Optional minus sign, digits, and one optional decimal point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_int(c) -> Column:
    """A plain integer as int; anything else, or an overflow, gives NULL."""
    c = as_col(c)
    return F.when(c.rlike(PLAIN_INT), c.try_cast("int"))


def parse_double(c) -> Column:
    """A plain decimal as double; anything else gives NULL."""
    c = as_col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_decimal(c, precision: int, scale: int) -> Column:
    """A plain decimal as an exact decimal; too many digits give NULL."""
    c = as_col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def parse_measure(c, unit: str = "g") -> Column:
    """Remove every occurrence of the unit text, then read a plain integer.

    '250g' gives 250; '250G', '1.2kg' and '2.5g' give NULL.
    """
    return parse_int(F.replace(as_col(c), F.lit(unit), F.lit("")))


def decimal_comma_text(c) -> Column:
    return F.translate(as_col(c), ",", ".")


def parse_decimal_comma(c) -> Column:
    """Turn every comma into a point, then read a plain decimal ('12,5' gives 12.5)."""
    return parse_double(decimal_comma_text(c))


def quantity_text(c, words: Mapping[str, str]) -> Column:
    return remap_values(c, words)


def parse_quantity(c, words: Mapping[str, str]) -> Column:
    """Map whole-word quantities exactly ('Two' gives 2), then read a plain integer."""
    return parse_int(quantity_text(c, words))


def price_text(c, symbols: str = "$") -> Column:
    c = as_col(c)
    for symbol in symbols:
        c = F.replace(c, F.lit(symbol), F.lit(""))
    return c


def parse_price(c, symbols: str = "$") -> Column:
    """Remove every currency symbol listed, then read a plain decimal."""
    return parse_double(price_text(c, symbols))


def percent_text(c) -> Column:
    return F.replace(as_col(c), F.lit("%"), F.lit(""))


def parse_percent(c) -> Column:
    """Remove every '%', then read a plain decimal on the 0-100 scale."""
    return parse_double(percent_text(c))


def scrubbed_text(c) -> Column:
    return F.regexp_replace(as_col(c), r"[^0-9.\-]", "")


def scrub_number(c) -> Column:
    """Delete every character but digits, '.' and '-', then cast to double.

    'tax 3.60' gives 3.6, 'USD 1,234.50' 1234.5, '12,50' 1250 and 'Rs. 5' 0.5;
    text left empty or malformed, such as 'n/a' or '1.2.3', gives NULL.
    """
    return scrubbed_text(c).try_cast("double")


def repair_sign(c, default=None) -> Column:
    """Absolute value; NULL becomes ``default`` when one is given.

    The negation is overflow-safe: the one value without a positive counterpart
    in its type gives NULL instead of failing the job.
    """
    c = as_col(c)
    out = F.when(c < 0, F.try_subtract(F.lit(0).cast("byte"), c)).otherwise(c)
    return out if default is None else F.coalesce(out, F.lit(default))
