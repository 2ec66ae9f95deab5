"""Stored summaries, recommendations, broken lines, customer history and feed tables."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from starforge import jobs
from starforge.plans import history
from starforge.plans.star import Star
from starforge.sources.named_tables import NamedTables


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def test_profiles_from_summaries(spark, source):
    exact = defaultdict(lambda: [0, 0, set()])
    for row in Star(spark, source).feed("order_items").collect():
        values = row.asDict()
        dated = re.search(r"/(\d{4})/(\d\d)/\d\d/", values.pop("source_file"))
        for period in ["all", *([dated[1], f"{dated[1]}-{dated[2]}"] if dated else [])]:
            for column, value in values.items():
                found = exact[period, column]
                found[0], found[1] = found[0] + 1, found[1] + (value is None)
                found[2].update([] if value is None else [value])
    profile = {(r.period, r.column_name): r for r in jobs.order_feed_profile_by_period(spark, source).collect()}
    assert profile.keys() == exact.keys()
    for key, (rows, nulls, values) in exact.items():
        assert (profile[key].row_count, profile[key].null_count) == (rows, nulls)
        assert profile[key].distinct_est == pytest.approx(len(values), rel=0.05)


def test_recommendations_equal_plain_python(spark, source):
    fact = jobs.gold_fact_order_items(spark, source).where("transaction_id IS NOT NULL AND product_id IS NOT NULL")
    baskets, owned = defaultdict(set), defaultdict(set)
    for row in fact.select("transaction_id", "product_id", "customer_id").collect():
        baskets[row.transaction_id].add(row.product_id)
        if row.customer_id is not None:
            owned[row.customer_id].add(row.product_id)
    orders = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    rules = defaultdict(list)
    for (a, b), count in pairs.items():
        if count >= 5:
            rules[a].append((b, count / orders[a]))
    expected = []
    for customer, products in owned.items():
        best = {}
        for a in products:
            for b, score in rules[a]:
                if b not in products:
                    best[b] = min(best.get(b, (0, "")), (-score, a))
        ranked = sorted((score, b, a) for b, (score, a) in best.items())[:10]
        expected += [(customer, i, b, a, -score) for i, (score, b, a) in enumerate(ranked, 1)]
    assert sorted(map(tuple, jobs.recommend_products(spark, source).collect())) == sorted(expected)


def test_history_opens_and_closes_versions(spark):
    def deliver(on, *customers):
        rows = spark.createDataFrame([(c, p, None, country, "MH") for c, p, country in customers],
                                     "customer_id string, phone string, country_code string, country string, state string")
        merged = history.store_delivery(tables, rows, on)
        return sorted((r.customer_id, r.phone, str(r.valid_from), r.valid_to and str(r.valid_to), r.is_current)
                      for r in merged.collect())

    tables = NamedTables(spark, "test_history")
    first, second, third = date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1)
    deliver(first, ("same", None, "India"), ("moved", "1", "India"), ("gone", "2", "India"))
    new = [("same", None, "India"), ("moved", "1", None), ("came", "3", "India")]
    expected = sorted([("same", None, "2023-01-01", None, 1), ("moved", "1", "2023-01-01", "2024-01-01", 0),
                       ("moved", "1", "2024-01-01", None, 1), ("gone", "2", "2023-01-01", "2024-01-01", 0),
                       ("came", "3", "2024-01-01", None, 1)], key=str)
    assert sorted(deliver(second, *new), key=str) == expected
    assert sorted(deliver(second, *new), key=str) == expected
    back = deliver(third, *new, ("gone", "2", "India"))
    assert [r for r in back if r[0] == "gone"] == [("gone", "2", "2023-01-01", "2024-01-01", 0),
                                                  ("gone", "2", "2025-01-01", None, 1)]
