"""Number parsers agree with a plain Python statement of the rules on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.functions import numbers

PLAIN_INT = re.compile(r"-?[0-9]+")
PLAIN_DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")

# Text made of the characters dirty numbers are built from.
texts = st.lists(st.text(alphabet="0123456789.-,$% eE\tgkTwo", max_size=8), min_size=1, max_size=40)


def py_int(s):
    if s is None or not PLAIN_INT.fullmatch(s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def py_double(s):
    return float(s) if s is not None and PLAIN_DEC.fullmatch(s) else None


def py_scrub(s):
    if s is None:
        return None
    kept = re.sub(r"[^0-9.\-]", "", s)
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", kept):
        return None
    return float(kept)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", numbers.parse_int("v").alias("i"), numbers.parse_double("v").alias("d"),
                     numbers.parse_price("v").alias("p"), numbers.scrub_number("v").alias("s")).collect()
    for r in rows:
        assert r["i"] == py_int(r["v"])
        assert r["d"] == py_double(r["v"])
        assert r["p"] == py_double(r["v"].replace("$", ""))
        assert r["s"] == py_scrub(r["v"])
