"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Every vector is scaled to length one, turned by one random rotation and kept as
its signs: one bit per dimension. From the bits and two numbers per vector the
inner product with a query is estimated, together with a bound on the error
that holds with high probability. Only vectors that the bound cannot rule out
are compared exactly.

Vectors are kept in lists of similar direction, each vector in one list, and a
query visits only the lists where its neighbours are likely to be. Lists are
fitted on a bounded sample, and so is the number of lists to visit: where
vectors form clear groups it stays small however many lists there are, and
where they do not it rises until the neighbours are found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from starforge.session import materialize

#: Components in a list of usual length: 8,192 vectors of 64.
VALUES_PER_LIST = 1 << 19
#: Bounds of the samples that lists are fitted on: components of vectors, and queries.
SAMPLE_VALUES = 1 << 24
SAMPLE_QUERIES = 2_048
#: Share of the sampled neighbours that the visited lists have to hold.
COVERAGE = 0.99
#: Width of the error bound in standard deviations of the estimate.
BOUND_WIDTH = 3.0
_SEED = 20_240_521
_ROWS_AT_ONCE = 512


def rotation(dim: int) -> np.ndarray:
    """The random rotation for vectors of ``dim`` components, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(_SEED + dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, correction factor and error factor of each row.

    With o the unit vector, s its signs / sqrt(dim) and q a query, the estimate
    of the inner product is (s . q) * correction and its error is seldom above
    |q| * error.
    """
    dim = vectors.shape[1]
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ rotation(dim)
    signs = turned >= 0
    overlap = np.abs(turned).sum(axis=1) / np.sqrt(dim)
    correction = length / overlap
    error = length * np.sqrt(np.maximum(0, 1 - overlap ** 2)) / overlap / np.sqrt(max(1, dim - 1))
    return np.packbits(signs, axis=1), correction, error * BOUND_WIDTH


def inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Row-wise inner products in double precision, summed from the first component to the last."""
    total = np.zeros(len(vectors))
    for i in range(vectors.shape[1]):
        total += vectors[:, i] * queries[:, i]
    return total


def _search(vector_ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, correction: np.ndarray,
            error: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query position, vector position, score) of the best ``k`` vectors of one block for each query."""
    dim = vectors.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1) / np.sqrt(dim)
    estimate = (queries @ rotation(dim)).astype(np.float32) @ signs.T * correction.astype(np.float32)
    estimate[query_ids[:, None] == vector_ids[None, :]] = -np.inf
    first = min(len(vectors), 4 * k)
    for at, query in enumerate(queries):
        row = estimate[at]
        others = row > -np.inf
        # Exact products of the most promising vectors give the mark that others have to reach.
        likely = np.argpartition(-row, first - 1)[:first]
        likely = likely[others[likely]]
        scores = inner_products(vectors[likely], query[None, :])
        mark = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        slack = np.linalg.norm(query) * error
        open_ = others & (row + slack >= mark)
        open_[likely] = False
        rest = np.flatnonzero(open_)
        found = np.concatenate([likely, rest])
        scores = np.concatenate([scores, inner_products(vectors[rest], query[None, :])])
        best = np.lexsort((vector_ids[found], -scores))[:k]
        yield np.full(len(best), at), found[best], scores[best]


class Lists(NamedTuple):
    """Lists of vectors of one dimension, and how many of them a query visits."""

    centres: np.ndarray        # direction of each list; a vector belongs to the closest
    means: np.ndarray          # mean vector of each list; a query visits the largest products
    visits: int
    vector_blocks: np.ndarray  # parts that a long list is cut into
    query_blocks: np.ndarray   # parts that the many queries of a list are cut into


def _chunks(count: int, size: int = _ROWS_AT_ONCE) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, count, size))


def _closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([(vectors[part] @ centres.T).argmax(axis=1) for part in _chunks(len(vectors))])


def _visited(queries: np.ndarray, means: np.ndarray, visits: int) -> np.ndarray:
    return np.argsort(-(queries @ means.T), axis=1, kind="stable")[:, :visits]


def _sums(vectors: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(owner, column, count) for column in vectors.T], axis=1)


def fit_lists(ids: np.ndarray, vectors: np.ndarray, share: float, query_ids: np.ndarray, queries: np.ndarray,
              query_share: float, k: int) -> Lists:
    """Lists for a table of which ``vectors`` are the given share, searched by queries like the given ones.

    The visits are the fewest that find ``COVERAGE`` of the sampled queries'
    neighbours in the sample. A neighbour there stands for 1 / ``share`` in the
    table, so no more than the nearest ``k`` times ``share`` are looked at.
    """
    size, dim = vectors.shape
    count = int(max(1, min(math.ceil(size / share * dim / VALUES_PER_LIST), size // 16)))
    order = np.random.default_rng(_SEED).permutation(size)
    ids, vectors = ids[order], vectors[order]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    centres = units[:count]
    for _ in range(8 if count > 1 else 0):
        total = _sums(units, _closest(units, centres), count)
        length = np.linalg.norm(total, axis=1)[:, None]
        centres = np.where(length > 0, total / np.maximum(length, 1e-300), centres)
    owner = _closest(units, centres)
    members = np.bincount(owner, minlength=count)
    means = _sums(vectors, owner, count) / np.maximum(members, 1)[:, None]

    visits, near = count, min(size, math.ceil(k * share))
    asked = np.zeros(count)
    if count > 1 and len(queries):
        ranks = []
        for part in _chunks(len(queries), 64):
            scores = queries[part] @ vectors.T
            scores[query_ids[part, None] == ids[None, :]] = -np.inf
            nearest = np.argpartition(-scores, near - 1, axis=1)[:, :near]
            place = np.argsort(_visited(queries[part], means, count), axis=1)
            ranks.append(np.take_along_axis(place, owner[nearest], axis=1).ravel())
        visits = int(np.quantile(np.concatenate(ranks), COVERAGE, method="higher")) + 1
        for part in _chunks(len(queries), 64):
            asked += np.bincount(_visited(queries[part], means, visits).ravel(), minlength=count)
    else:
        asked += len(queries)
    longest = 2 * VALUES_PER_LIST / dim
    return Lists(centres, means, visits, 1 + (members / share // longest).astype(np.int64),
                 1 + (asked / query_share // longest).astype(np.int64))


def _one_list(dim: int) -> Lists:
    """For dimensions too rare to be in the sample."""
    one = np.ones(1, np.int64)
    return Lists(np.zeros((1, dim)), np.zeros((1, dim)), 1, one, one)


def _by_dimension(sample: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each dimension, by ascending id."""
    sample = sample.sort_by("id")
    dims = sample["dim"].to_numpy()
    parts = {int(d): sample.filter(pa.array(dims == d)) for d in np.unique(dims)}
    return {d: (part["id"].to_numpy(), _matrix(part["vector"])) for d, part in parts.items()}


def _spread(lists: dict[int, Lists], asking: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends each vector to its list, or each query to the lists it visits.

    Where a list is cut into blocks, a row belongs to one block of its own kind
    and goes once to each block of the other kind.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                of_dim, known = batch.filter(pa.array(dims == dim)), lists.get(int(dim)) or _one_list(int(dim))
                own, other = known.vector_blocks, known.query_blocks
                if asking:
                    own, other = other, own
                for part in _chunks(len(of_dim)):
                    rows = of_dim.slice(part.start, _ROWS_AT_ONCE)
                    vectors = _matrix(rows.column("vector"))
                    if asking:
                        target = _visited(vectors, known.means, known.visits)
                    else:
                        target = _closest(vectors / np.linalg.norm(vectors, axis=1)[:, None], known.centres)[:, None]
                    mixed = rows.column("id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    row = np.repeat(np.arange(len(rows)), target.shape[1])
                    target = target.ravel()
                    block = (mixed[row] >> np.uint64(33)).astype(np.int64) % own[target]
                    copies = other[target]
                    across = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    row, target, block = (np.repeat(x, copies) for x in (row, target, block))
                    blocks = (across, block) if asking else (block, across)
                    for out in _chunks(len(row), 16 * _ROWS_AT_ONCE):
                        yield pa.RecordBatch.from_arrays(
                            [*rows.take(pa.array(row[out])).columns, pa.array(target[out], pa.int64()),
                             *[pa.array(b[out], pa.int64()) for b in blocks]],
                            names=[*rows.schema.names, "list", "vector_block", "query_block"])

    return place


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``table`` for each row of ``queries``.

    Nearness is the largest inner product in double precision; ties go to the
    smaller id. Rows of ``table`` with the query's own id are left out. Ids or
    vectors that are NULL, and vectors that are empty, zero or hold a NULL or
    non-finite component, take no part; a query meets vectors of its own
    dimension only. Of several queries with one id the smallest vector counts;
    repeated rows of ``table`` are all candidates.

    Of rows with equal vectors only the ``k`` + 1 smallest ids can be among the
    nearest, so the others are left out first: however often a vector is
    repeated, its list stays short.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector, kind = F.col("vector"), df.schema[vector_col].dataType
        single = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
        broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & vector.isNotNull())
                .where(~broken & F.exists(vector, lambda x: x != 0))
                .withColumn("dim", F.size("vector")))

    def sampled(df: DataFrame, share: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        drawn = F.pmod(F.xxhash64("id", F.lit(_SEED)), F.lit(1 << 30)) < int(share * (1 << 30))
        return _by_dimension(df.where(drawn).toArrow())

    copies = Window.partitionBy("vector").orderBy("id")
    vectors = materialize(usable(table).withColumn("copy", F.dense_rank().over(copies))
                          .where(F.col("copy") <= k + 1).drop("copy"))
    asked = usable(queries)
    rows, values = vectors.agg(F.count("id"), F.coalesce(F.sum("dim"), F.lit(0))).first()
    wanted = min(max(8_192, 64 * values / VALUES_PER_LIST), SAMPLE_VALUES * rows / max(1, values))
    share, query_share = min(1.0, wanted / max(1, rows)), min(1.0, SAMPLE_QUERIES / max(1, asked.count()))
    sample, query_sample = sampled(vectors, share), sampled(asked, query_share)
    lists = {}
    for dim, (ids, drawn) in sample.items():
        query_ids, drawn_queries = query_sample.get(dim, (np.zeros(0, np.int64), np.zeros((0, dim))))
        lists[dim] = fit_lists(ids, drawn, share, query_ids, drawn_queries, query_share, k)

    def placed(df: DataFrame, asking: bool) -> DataFrame:
        kind = df.schema["vector"].dataType.simpleString()
        return df.mapInArrow(_spread(lists, asking), f"id long, vector {kind}, dim int, list long, "
                                                     "vector_block long, query_block long")

    def meet(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            ids, query_ids = block["id"].to_numpy(), asked["id"].to_numpy()
            stored, wanted = _matrix(block["vector"]), _matrix(asked["vector"])
            codes = encode(stored)
            for part in _chunks(len(asked)):
                for at, which, score in _search(ids, stored, *codes, query_ids[part], wanted[part], k):
                    found.append((query_ids[part][at], ids[which], score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["dim", "list", "vector_block", "query_block"]
    one_each = asked.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector"))
    matches = placed(vectors, False).groupBy(*keys).cogroup(placed(one_each, True).groupBy(*keys)).applyInArrow(
        meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
