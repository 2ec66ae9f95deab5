import math

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import jobs, mixing, nearest, url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), (None, "/", "block")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:cut], rest[cut:]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = path[:min((path.find(c) for c in "?#" if c in path), default=len(path))]
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES
               if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_verdicts_match_trying_every_rule(spark):
    urls = [None, "", "example.org/es/", "http://", "http://org", "http://org/", "HTTP://A.Example.ORG/es/x?y#z",
            "http://example.org/en/12", "http://notexample.org/es/", "https://x.com/de/", "https://x.com/de",
            "https://com/fr/?q=://example.org/es/", "x://É.com/fr/ü", "http://example.org:80/es/", "a\nb://org/\n",
            "http://" + "a." * 20_000 + "com/de/" + "p" * 50_000, "http://example.org/es/", "http://example.org/es/"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                                  "page_id int, url string, host string, seen string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages, rules)
    assert sorted(judged.columns) == sorted(["page_id", "url", "seen", "host", "path", "rule", "verdict"])
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_page_verdicts_follow_the_publishers_rules(spark, tmp_path):
    expected = {"http://a.org/x": ("org/", "allow"), "http://example.org/es/x": ("example.org/es/", "block"),
                "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
                "http://a.com/fr/x": ("com/fr/", "allow"), "http://a.com/de/x": ("com/de/", "block"),
                "http://a.com/en/x": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in jobs.page_url_verdicts(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(expected.values()))


def test_mix_meets_its_targets(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(mixing, "_ROWS_PER_RANGE", 10)
    planned = mixing.mix_sources(odd_docs, keep=["doc_id", "source"]).collect()
    assert len(planned) == odd_docs.count()
    sizes, taken, targets = {}, {}, {}
    for r in planned:
        source = r["row"]["source"]
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
        targets[source] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, free, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * sizes[s]}
        for s in full or free:
            expected[s] = 2.0 * sizes[s] if full else level * weights[s]
        left -= sum(expected[s] for s in full)
        free = free - full if full else set()
    for s in sizes:
        assert math.isclose(targets[s], expected[s], rel_tol=1e-9)
        assert abs(taken[s] - targets[s]) <= 0.5
    again = mixing.mix_sources(odd_docs.repartition(7), keep=["doc_id", "source"]).collect()
    assert sorted((str(r["row"]), r["taken"]) for r in again) == sorted((str(r["row"]), r["taken"]) for r in planned)
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    words = mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " "))))
    assert {r[0]: r[1] for r in words.collect()} == {s: n for s, n in taken.items() if n}
    assert mixing.mix_sources(no_docs).count() == 0


def test_nearest_vectors_match_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VALUES_PER_LIST", 32 * 50)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 32))
    vectors = (centres[rng.integers(0, 8, 700)] + 0.4 * rng.standard_normal((700, 32))).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    odd = [(900, None), (920, [0.0] * 32), (940, [None] + [1.0] * 31), (960, [float("nan")] * 32),
           (980, [float("inf")] * 32), (None, [1.0] * 32), (1000, []), (1020, [1.0, 2.0]), (1021, [1.0, 1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = {}
    for r in nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact, hits = vectors.astype(float), 0
    assert set(found) == {*range(0, 700, 20), 1020}
    assert found.pop(1020) == [(1021, 3.0)]
    for query, matches in found.items():
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(700), -np.round(scores, 9))) if i != query][:10]
        hits += len({i for i, _ in matches} & set(order))
        assert np.allclose([s for _, s in matches], [scores[i] for i, _ in matches], rtol=1e-12)
        assert matches == sorted(matches, key=lambda m: (-m[1], m[0]))
    assert hits >= 0.98 * 10 * len(found)
    assert nearest.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_a_vector_that_a_third_of_the_rows_repeat(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VALUES_PER_LIST", 16 * 4)  # long lists are cut into blocks
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((600, 16))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 30 = 0"), k=5).orderBy("query_id", "rank").collect()
    # Every query is one of the copies, so its nearest are the smallest ids of the others.
    assert len(found) == 20 * 5
    for query in range(0, 600, 30):
        own = np.setdiff1d(np.arange(0, 600, 3), [query])[:5]
        longer = [i for i in range(600) if i % 3 and vectors[i] @ vectors[0] > vectors[0] @ vectors[0]]
        best = sorted(longer, key=lambda i: -(vectors[i] @ vectors[0]))[:5]
        assert [r["vec_id"] for r in found if r["query_id"] == query] == [*best, *own][:5]


def test_queries_visit_few_lists_where_vectors_form_groups(monkeypatch):
    monkeypatch.setattr(nearest, "VALUES_PER_LIST", 32 * 100)
    rng = np.random.default_rng(8)
    grouped = rng.standard_normal((40, 32))[rng.integers(0, 40, 4_000)] + 0.05 * rng.standard_normal((4_000, 32))
    even = rng.standard_normal((4_000, 32))
    ids = np.arange(4_000)
    few, many = (nearest.fit_lists(ids, v, 1.0, ids[:200], v[:200], 1.0, 10) for v in (grouped, even))
    assert len(few.centres) == len(many.centres) == 40
    assert few.visits <= 8 < many.visits
