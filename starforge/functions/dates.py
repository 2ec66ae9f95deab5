"""Date and time rules: strict parsing, integer date keys, labels and UTC days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._col import as_col

ORDER_DATE_FORMAT = "yyyy-MM-dd"
CALENDAR_DATE_FORMAT = "dd-MM-yyyy"
# Order times arrive in either layout; the first that parses wins.
ORDER_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")

# Layouts that a cast reads too, at half the cost of a pattern, once the text is known to have their shape.
_ISO_SHAPES = {"yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
               "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"}
_MICROS_PER_DAY = 86_400_000_000
_LANDING_DATE = r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def parse_date(c, fmt: str = ORDER_DATE_FORMAT) -> Column:
    """Strict date parse; text in any other layout (or an impossible date) gives NULL.

    Two-letter fields need two digits, so '9-3-2024' does not match 'dd-MM-yyyy'.
    """
    c = as_col(c)
    return F.when(c.rlike(_ISO_SHAPES[fmt]), c.try_cast("date")) if fmt in _ISO_SHAPES else F.try_to_date(c, fmt)


def _may_fit(c: Column, fmt: str) -> Column | None:
    """Whether the third character of a text rules out a layout that starts with 'yyyy' or a two-letter field.

    A failed parse costs many times a successful one, so texts of another layout are not tried.
    """
    third = F.substring(c, 3, 1)
    if fmt.startswith("yyyy"):
        return third.between("0", "9")
    return third == fmt[2] if fmt[:2] in ("dd", "MM") and not fmt[2].isalpha() and fmt[2] not in "'[" else None


def parse_timestamp(c, formats: Sequence[str] = ORDER_TS_FORMATS) -> Column:
    """Take the first layout that parses; none gives NULL. Clock values are session-zone (UTC)."""
    c = as_col(c)
    tries = [(c.try_cast("timestamp"), c.rlike(_ISO_SHAPES[f])) if f in _ISO_SHAPES
             else (F.try_to_timestamp(c, F.lit(f)), _may_fit(c, f)) for f in formats]
    return F.coalesce(*[parsed if fits is None else F.when(fits, parsed) for parsed, fits in tries])


def date_key(c) -> Column:
    """Integer yyyyMMdd key shared by the fact and the date dimension."""
    c = as_col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(as_col(c), "MMMM")


def month_label(c) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(as_col(c), "yyyy-MM")


def weekday_name(c) -> Column:
    """English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(as_col(c), "EEEE")


def period_label(prefix: str, number, year) -> Column:
    """Labels such as 'Q3-2025' or 'Week31-2025'; NULL when any part is NULL."""
    return F.concat(F.lit(prefix), as_col(number).cast("string"), F.lit("-"),
                    as_col(year).cast("string"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def landing_date(path) -> Column:
    """The date named by the yyyy/MM/dd folders of a landing path; NULL without one."""
    return F.replace(F.regexp_extract(as_col(path), _LANDING_DATE, 1), F.lit("/"), F.lit("-")).try_cast("date")
