"""Operators checked against brute-force Python versions on small generated inputs."""

import itertools
import math
import random

from pyspark.sql import functions as F

from starforge.operators.dedup import deduplicate, duplicate_keys
from starforge.operators.graph import connected_components


def union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # a long chain, the case where plain label propagation needs many rounds
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("x", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    linked = {n for e in edges if e[0] != e[1] for n in e}
    want = union_find_components([e for e in edges if e[0] != e[1]], sorted(linked))
    assert got == want


def test_deduplicate_ignores_partitioning_and_order(spark):
    rows = [("k1", "1", "b"), ("k1", "1", "a"), ("k1", "01", "c"), (None, "1", "z"), (None, "1", "y")]
    df = spark.createDataFrame(rows, "order_id string, item_seq string, v string")
    a = sorted(map(tuple, deduplicate(df, ["order_id", "item_seq"]).collect()), key=str)
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(3)
    b = sorted(map(tuple, deduplicate(shuffled, ["order_id", "item_seq"]).collect()), key=str)
    assert a == b
    assert len(a) == 3
    assert (None, "1", "y") in a and ("k1", "1", "a") in a


def test_duplicate_keys_count_null_as_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("b",), ("b",)], "k string")
    got = {r["k"]: r["row_count"] for r in duplicate_keys(df, ["k"]).collect()}
    assert got == {None: 2, "b": 2}
