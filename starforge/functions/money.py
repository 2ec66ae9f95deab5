"""Money rules of the order-line fact: gross, discount, net and INR value.

By default the arithmetic is IEEE double in a fixed order with results rounded
up to whole units, so 7% of 100 gives a discount of 8. ``exact`` variants do the
same steps in decimal.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._col import as_col
from starforge.sources.lookups import INR_RATES

EXACT_PRICE = "decimal(18,4)"
EXACT_PERCENT = "decimal(9,4)"
EXACT_GROSS = "decimal(22,4)"
EXACT_NET = "decimal(24,4)"
EXACT_RATE = "decimal(12,6)"


def currency_key(c) -> Column:
    """Currency text as looked up: outer spaces trimmed, upper case."""
    return F.upper(F.trim(as_col(c)))


def rate_for(currency, rates: Mapping[str, float] = INR_RATES, exact: bool = False) -> Column:
    """INR per unit of the trimmed, upper-cased currency; unknown codes and NULL give NULL.

    The rates are a literal map inside the expression, so the lookup needs no
    join or broadcast and stays inside whole-stage code generation.
    """
    pairs = []
    for code, rate in rates.items():
        value = (F.lit(Decimal(str(rate))).cast(EXACT_RATE) if exact
                 else F.lit(float(rate)).cast("double"))
        pairs += [F.lit(code), value]
    return F.try_element_at(F.create_map(*pairs), currency_key(currency))


def is_priced(currency, rates: Mapping[str, float] = INR_RATES) -> Column:
    """True when the trimmed, upper-cased currency has a rate; NULL currency gives False."""
    return F.coalesce(currency_key(currency).isin(list(rates)), F.lit(False))


def _whole(amount: Column) -> Column:
    """The amount rounded up as bigint; NULL when it does not fit."""
    return F.when(F.abs(amount) < F.lit(2.0 ** 63), F.ceil(amount).cast("bigint"))


def discount_amount(gross, pct) -> Column:
    """ceiling(gross * (pct / 100.0)) as bigint, in whole units of the sale currency."""
    return _whole(as_col(gross) * (as_col(pct) / F.lit(100.0)))


def line_amounts(qty, price, pct, tax) -> dict[str, Column]:
    """gross = qty * price; discount; net = gross - discount + tax. NULL operands give NULL."""
    gross = as_col(qty) * as_col(price)
    discount = discount_amount(gross, pct)
    net = gross - discount + as_col(tax)
    return {"gross_amount": gross, "discount_amount": discount, "net_amount": net}


def convert_currency(amount, rate) -> Column:
    """ceiling(amount * rate) as bigint: the INR value rounded up per line."""
    return _whole(as_col(amount) * as_col(rate))


def exact_line_amounts(qty, price, pct, tax) -> dict[str, Column]:
    """The steps of :func:`line_amounts` in exact decimal arithmetic; what does not fit is NULL."""
    gross = F.try_multiply(as_col(qty).cast("decimal(10,0)"), as_col(price)).try_cast(EXACT_GROSS)
    share = F.try_multiply(F.try_multiply(gross, as_col(pct)), F.lit(Decimal("0.01")))
    discount = F.ceil(share).try_cast("bigint")
    net = F.try_add(F.try_subtract(gross, discount.cast("decimal(20,0)")), as_col(tax)).try_cast(EXACT_NET)
    return {"gross_amount": gross, "discount_amount": discount, "net_amount": net}
