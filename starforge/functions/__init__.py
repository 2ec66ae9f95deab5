"""Column rules: each takes and returns a Spark Column built from built-in functions."""

from starforge.functions.dates import (date_key, landing_date, month_label, month_name,
                                       parse_date, parse_timestamp, period_label, utc_date,
                                       weekday_name)
from starforge.functions.flags import membership_flag, presence_flag
from starforge.functions.money import (convert_currency, currency_key, discount_amount,
                                       exact_line_amounts, is_priced, line_amounts, rate_for)
from starforge.functions.numbers import (parse_decimal, parse_decimal_comma, parse_double,
                                         parse_int, parse_measure, parse_percent, parse_price,
                                         parse_quantity, repair_sign, scrub_number)
from starforge.functions.text import normalize_case, remap_values, sanitize_code, trim_text

__all__ = [
    "convert_currency", "currency_key", "date_key", "discount_amount", "exact_line_amounts",
    "is_priced", "landing_date", "line_amounts", "membership_flag", "month_label", "month_name",
    "normalize_case", "parse_date", "parse_decimal", "parse_decimal_comma", "parse_double",
    "parse_int", "parse_measure", "parse_percent", "parse_price", "parse_quantity",
    "parse_timestamp", "period_label", "presence_flag", "rate_for", "remap_values",
    "repair_sign", "sanitize_code", "scrub_number", "trim_text", "utc_date", "weekday_name",
]
