"""Reports over landed lines and price series against plain Python versions, on clean and odd rows."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from starforge import jobs
from starforge.functions.dates import parse_date
from starforge.sources.lookups import INR_RATES


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(spark, source):
    raw = spark.read.parquet(f"{source}/order_items.parquet")
    return raw.withColumn("day", parse_date("dt")).collect()


def landed(path: str) -> date | None:
    found = re.search(r"/(\d{4})/(\d\d)/(\d\d)/", path)
    return date(*map(int, found.groups())) if found else None


def test_landing_file_report(spark, source, lines):
    report = {r.source_file: r for r in jobs.landing_file_report(spark, source).collect()}
    seen, new = set(), Counter()
    for row in sorted(lines, key=lambda r: (landed(r.source_file) is None, landed(r.source_file) or date.min,
                                            r.source_file.encode())):
        if (row.order_id, row.item_seq) not in seen:
            seen.add((row.order_id, row.item_seq))
            new[row.source_file] += 1
    held = Counter(r.source_file for r in jobs.quarantine_order_items(spark, source).collect())
    rows = Counter(r.source_file for r in lines)
    assert {f: (r.landing_date, r.rows, r.new_keys, r.repeated_rows, r.quarantined_rows) for f, r in report.items()} == {
        f: (landed(f), n, new[f], n - new[f], held[f]) for f, n in rows.items()}
    assert sum(r.new_keys for r in report.values()) == jobs.silver_order_items(spark, source).count()


def test_revenue_by_landing_lag(spark, source, lines):
    report = jobs.revenue_by_landing_lag(spark, source).collect()
    first = {}
    for row in lines:
        key = tuple(v for k, v in row.asDict().items() if k != "source_file")
        days = [d for d in (first.get(key), landed(row.source_file)) if d]
        first[key] = min(days) if days else None
    counts = defaultdict(Counter)
    for key, day in first.items():
        if key[-1] and day:
            counts[f"{key[-1]:%Y-%m}"][(day - key[-1]).days] += 1
    assert {(r.month, r.days_late): r.lines for r in report} == {
        (m, late): n for m, per_lag in counts.items() for late, n in per_lag.items()}
    for row in report:
        per_lag = counts[row.month]
        assert row.landed_share == pytest.approx(
            sum(n for late, n in per_lag.items() if late <= row.days_late) / sum(per_lag.values()))


def test_customer_order_rhythm(spark, source, lines):
    days = defaultdict(set)
    for row in lines:
        if row.day and row.customer_id is not None:
            days[row.customer_id].add(row.day)
    latest, expected = max(max(d) for d in days.values()), {}
    for customer, dates in days.items():
        ordered = sorted(dates)
        gaps = sorted((b - a).days for a, b in zip(ordered, ordered[1:]))
        if gaps:
            silent = (latest - ordered[-1]).days
            expected[customer] = (len(ordered), gaps[(len(gaps) + 1) // 2 - 1], gaps[-1], ordered[-1], silent,
                                  int(silent > gaps[-1]))
    assert {r.customer_id: tuple(r)[1:] for r in jobs.customer_order_rhythm(spark, source).collect()} == expected


def test_currency_mix(spark, source):
    groups = defaultdict(list)
    for row in jobs.gold_fact_order_items(spark, source).collect():
        if row.customer_id is not None and row.transaction_id is not None:
            text = row.unit_price_currency
            groups[row.customer_id].append(None if text is None else text.strip(" ").upper())
    assert {r.customer_id: tuple(r)[1:] for r in jobs.fact_currency_mix_by_customer(spark, source).collect()} == {
        c: (len(found), sorted(set(found) - {None}), sum(x not in INR_RATES for x in found),
            sum(x not in INR_RATES for x in found) / len(found)) for c, found in groups.items()}


def test_market_price_changes(spark, source):
    series = defaultdict(lambda: defaultdict(list))
    for r in jobs.market_price_readings(spark, source).collect():
        if None not in (r.market, r.commodity, r.modal_price):
            series[r.state, r.district, r.market, r.commodity, r.variety][r.snapshot_date].append(r.modal_price)
    expected = {}
    for key, days in series.items():
        means = {d: sum(p) / len(p) for d, p in days.items()}
        for before, day in zip(sorted(means), sorted(means)[1:]):
            expected[*key, day] = (means[day], before, means[before], means[day] / means[before] if means[before] else None)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.market_price_changes(spark, source).collect()}
    assert found.keys() == expected.keys()
    for key, (price, before, earlier, ratio) in expected.items():
        assert found[key][1] == before
        assert [found[key][i] for i in (0, 2, 3)] == pytest.approx([price, earlier, ratio])
