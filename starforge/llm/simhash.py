"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit b is set when more than half of the document's
word shingles have bit b set in their 64-bit hash, so similar documents differ
in few bits. Documents whose fingerprints differ in at most ``max_bits`` bits
are linked, and linked documents form groups.

Links are found without comparing all pairs. A fingerprint is cut into 32
segments of two bits, and each segment is replaced by its number of set bits
(0, 1 or 2). Two fingerprints differ in at least as many bits as the Manhattan
distance of these vectors, so only pairs close in that grid can be linked. The
grid is searched in parts of several segments: when two vectors are at most
2 * parts - 1 apart, they are at most 1 apart within some part. One side of the
join therefore stands in its own cell, the other also in the cells one step
away, and the pairs that meet are compared bit by bit.

Only distinct fingerprints take part, each once, so copies never multiply.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.operators.graph import connected_components
from starforge.session import materialize

_HASH_SEED = 42
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = [words], 1
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        count = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), _HASH_SEED) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        octets = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a bigint with the same 64 bits."""
    @pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return compute(text)


def _bits(value: int) -> int:
    """An unsigned 64-bit pattern as the bigint with the same bits."""
    return value - (1 << 64) if value >= 1 << 63 else value


def close_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(src, dst) for all pairs of distinct ``fingerprint`` values at most ``max_bits`` apart.

    A pair can appear more than once. Input values must be distinct.
    """
    parts = max_bits // 2 + 1
    code = F.col("fingerprint")
    low, high = code.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(code, 1).bitwiseAND(F.lit(_LOW_BITS))
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    grid = fingerprints.select(code, counts.alias("counts"))
    cells, probes = [], []
    for part in range(parts):
        segments = range(part * _SEGMENTS // parts, (part + 1) * _SEGMENTS // parts)
        mask = _bits(sum(3 << 2 * s for s in segments))
        cell = F.col("counts").bitwiseAND(F.lit(mask))
        # One step changes the number of set bits by one, so of two neighbours
        # exactly one has an even number: only that one visits the other.
        even = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(mask))) % 2 == 0
        steps = []
        for s in segments:
            here = F.shiftrightunsigned(F.col("counts"), 2 * s).bitwiseAND(F.lit(3))
            # 0 <-> 1 flips the segment's low bit, 1 <-> 2 both bits.
            steps += [F.when(even & (here < 2), cell.bitwiseXOR(F.lit(_bits(1 << 2 * s)))),
                      F.when(even & (here > 0), cell.bitwiseXOR(F.lit(_bits(3 << 2 * s))))]
        cells.append(F.struct(F.lit(part).alias("part"), cell.alias("cell")))
        around = F.array_compact(F.array(*steps))
        probes.append(F.arrays_zip(F.array_repeat(F.lit(part), F.size(around)).alias("part"), around.alias("cell"),
                                   F.array_repeat(F.lit(False), F.size(around)).alias("home")))
        probes.append(F.array(F.struct(F.lit(part).alias("part"), cell.alias("cell"),
                                       F.lit(True).alias("home"))))
    left = grid.select(F.col("fingerprint").alias("src"), F.inline(F.concat(*probes)))
    right = grid.select(F.col("fingerprint").alias("dst"), F.inline(F.array(*cells)))
    return (left.join(right, ["part", "cell"])
            .where((~F.col("home") | (F.col("src") < F.col("dst")))
                   & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
            .select("src", "dst"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own id included. Texts that are NULL, empty or blank have fingerprint
    0 and are linked like any other. Rows with the same text always share a
    group. A NULL id never names a group; a group of NULL ids only has a NULL
    component. Other columns of ``docs`` are ignored.
    """
    coded = materialize(docs.select(F.col(id_col).alias("id"),
                                    fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = coded.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = connected_components(close_pairs(distinct, max_bits))
    named = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.select("fingerprint", "first",
                         F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return coded.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were.

    The document with the group's smallest id stays; of several rows with that
    id, one. Rows with a NULL id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(
        F.col(id_col).alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    order = Window.partitionBy("id").orderBy("text_hash")
    first = (rows.join(kept, F.col("id") == F.col("kept_id"))
             .withColumn("nth", F.row_number().over(order)).where("nth = 1").select("row.*"))
    return first.unionByName(docs.where(F.col(id_col).isNull()))
