"""Column rules on small hand-made inputs, including the awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import dates, flags, money, numbers, text
from starforge.plans.gold import region_of
from starforge.sources.lookups import CHANNEL_NAMES, QUANTITY_WORDS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_trim_keeps_tabs(spark):
    assert one_col(spark, [" a ", "\ta\t", None], text.trim_text) == ["a", "\ta\t", None]


def test_sanitize_code(spark):
    assert one_col(spark, [" ab-1#", "##", "br07!", None], text.sanitize_code) == ["ab1", "", "br07", None]


def test_title_case_is_first_letter_only(spark):
    out = one_col(spark, ["MONDAY", "tUESDAY", "monday", "", None], lambda c: text.normalize_case(c, "title"))
    assert out == ["Monday", "Tuesday", "Monday", "", None]


def test_remap_is_exact(spark):
    out = one_col(spark, ["web", "WEB", "app", "Web ", None], lambda c: text.remap_values(c, CHANNEL_NAMES))
    assert out == ["Website", "WEB", "Mobile", "Web ", None]


def test_parse_measure(spark):
    out = one_col(spark, ["250g", "250", "250G", "2kg", "2.5g", None], lambda c: numbers.parse_measure(c, "g"))
    assert out == [250, 250, None, None, None, None]


def test_parse_decimal_comma(spark):
    out = one_col(spark, ["12,5", "12.5", "1,234.5", "approx 20", "20", None], numbers.parse_decimal_comma)
    assert out == [12.5, 12.5, None, None, 20.0, None]


def test_parse_quantity(spark):
    out = one_col(spark, ["Two", "3", "two", "2.0", "1.5", "-1", "0", " 2", "2\n", None],
                  lambda c: numbers.parse_quantity(c, QUANTITY_WORDS))
    assert out == [2, 3, None, None, None, -1, 0, None, None, None]


def test_parse_int_overflow_is_null(spark):
    assert one_col(spark, ["2147483647", "2147483648", "01"], numbers.parse_int) == [2147483647, None, 1]


def test_parse_price(spark):
    out = one_col(spark, ["$19.99", "19.99", "£5", "$1,200", "Rs 9147", "1e5", "NaN", None], numbers.parse_price)
    assert out == [19.99, 19.99, None, None, None, None, None, None]


def test_parse_percent(spark):
    assert one_col(spark, ["15%", "15", "12.5%", "%", None], numbers.parse_percent) == [15.0, 15.0, 12.5, None, None]


def test_scrub_number(spark):
    out = one_col(spark, ["USD 1,234.50", "12,50", "Rs. 5", "n/a", "tax 3.60", "1.2.3", "-", None],
                  numbers.scrub_number)
    assert out == [1234.5, 1250.0, 0.5, None, 3.6, None, None, None]


def test_repair_sign(spark):
    assert one_col(spark, [-4, 3, None], lambda c: numbers.repair_sign(c, 0), "int") == [4, 3, 0]
    assert one_col(spark, [-4, None], numbers.repair_sign, "int") == [4, None]
    assert one_col(spark, [-2147483648], numbers.repair_sign, "int") == [None]


def test_parse_dates_strictly(spark):
    out = one_col(spark, ["09-03-2024", "31-02-2024", "9-3-2024", None],
                  lambda c: dates.parse_date(c, dates.CALENDAR_DATE_FORMAT))
    assert out == [dt.date(2024, 3, 9), None, None, None]
    out = one_col(spark, ["2024-03-09", "09/03/2024", "2024-3-9", "2024-03-09 "], dates.parse_date)
    assert out == [dt.date(2024, 3, 9), None, None, None]


def test_parse_timestamp_takes_first_layout(spark):
    out = one_col(spark, ["2024-03-09 10:11:12", "09-03-2024 10:11", "09-03-2024 10:11:12",
                          "2024-03-09T10:11:12", None], dates.parse_timestamp)
    assert out == [dt.datetime(2024, 3, 9, 10, 11, 12), dt.datetime(2024, 3, 9, 10, 11), None, None, None]


def test_date_key_month_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 7, 31), 3, 2025), (None, None, 2025)], "d date, q int, y int")
    rows = df.select(dates.date_key("d"), dates.month_name("d"),
                     dates.period_label("Q", F.col("q"), F.col("y"))).collect()
    assert tuple(rows[0]) == (20250731, "July", "Q3-2025")
    assert tuple(rows[1]) == (None, None, None)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = df.select(F.lit("2024-03-09 23:30:00+00:00").cast("timestamp").alias("ts"))
        assert ts.select(dates.utc_date("ts")).first()[0] == dt.date(2024, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_landing_date(spark):
    out = one_col(spark, ["landing/order_items/2024/03/09/batch-1.csv", "elsewhere.csv"], dates.landing_date)
    assert out == [dt.date(2024, 3, 9), None]


def test_flags(spark):
    assert one_col(spark, ["", "  ", None], flags.presence_flag) == [1, 1, 0]
    out = one_col(spark, ["Saturday", "saturday", None], lambda c: flags.membership_flag(c, ["Saturday", "Sunday"]))
    assert out == [1, 0, 0]


def test_region_lookup(spark):
    df = spark.createDataFrame([("Australia", "WA"), ("United States", "WA"), ("India", None),
                                ("Canada", "IL"), ("india", "MH")], "country string, state string")
    out = [r[0] for r in df.select(region_of("country", "state")).collect()]
    assert out == ["West", "Other", "Other", "Other", "Other"]


MONEY_CASES = [
    # quantity, price, pct, tax, currency, gross, discount, net, inr
    (2, 19.99, 15.0, 3.60, "USD", 39.98, 6, 37.58, 3318),
    (3, 10.50, 0.0, 1.25, " gbp ", 31.50, 0, 32.75, 3864),
    (-1, 25.0, 10.0, 0.0, "CAD", -25.0, -2, -23.0, -1447),
    (1, 40.0, 5.0, 2.0, "EUR", 40.0, 2, 40.0, None),
    (1, 40.0, None, 2.0, "INR", 40.0, None, None, None),
    (1, 100.0, 7.0, 0.0, "INR", 100.0, 8, 92.0, 92),
]


@pytest.mark.parametrize("case", MONEY_CASES)
def test_double_money(spark, case):
    q, p, pct, tax, cur, gross, disc, net, inr = case
    df = spark.createDataFrame([(q, p, pct, tax, cur)], "q int, p double, pct double, tax double, cur string")
    a = money.line_amounts("q", "p", "pct", "tax")
    row = df.select(a["gross_amount"], a["discount_amount"], a["net_amount"],
                    money.convert_currency(a["net_amount"], money.rate_for("cur"))).first()
    assert row[0] == pytest.approx(gross)
    assert row[1] == disc
    assert (row[2] is None and net is None) or row[2] == pytest.approx(net)
    assert row[3] == inr


def test_exact_money_rounds_seven_percent_down(spark):
    df = spark.createDataFrame([(1, "100", "7", "0", "INR")], "q int, p string, pct string, tax string, cur string")
    a = money.exact_line_amounts("q", F.col("p").cast("decimal(18,4)"), F.col("pct").cast("decimal(9,4)"),
                                 F.col("tax").cast("decimal(18,4)"))
    row = df.select(a["discount_amount"], a["net_amount"],
                    F.ceil(a["net_amount"] * money.rate_for("cur", exact=True)).cast("bigint")).first()
    assert row[0] == 7 and float(row[1]) == 93.0 and row[2] == 93


def test_plain_dates_and_times_are_read_like_their_patterns(spark):
    days = ["2024-02-29", "2023-02-29", "0000-01-01", "9999-12-31", "2024-13-01", "2024-1-01", " 2024-01-01", "2024-01-01 ",
            "2024-01-01\n", "1582-10-10", "2024-00-10", "2024-04-31", "", None]
    clocks = ["00:00:00", "24:00:00", "23:59:60", "23:60:00", "12:34:56", "1:02:03", "12:34:56 ", "12:34"]
    texts = spark.createDataFrame([(t,) for t in days + [f"{d} {c}" for d in days for c in clocks]], "t string")
    path = F.concat(F.lit("a/"), F.translate("t", "-", "/"), F.lit("/b.csv"))
    folder = F.nullif(F.regexp_extract(path, "/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1), F.lit(""))
    pairs = [(dates.parse_date("t"), F.try_to_date("t", "yyyy-MM-dd")),
             (dates.parse_timestamp("t"), F.try_to_timestamp("t", F.lit("yyyy-MM-dd HH:mm:ss"))),
             (dates.landing_date(path), F.try_to_date(folder, "yyyy/MM/dd"))]
    for read, pattern in pairs:
        assert texts.where(~read.eqNullSafe(pattern)).select(F.col("t")).collect() == []
        assert texts.where(read.isNotNull()).count() > 3
