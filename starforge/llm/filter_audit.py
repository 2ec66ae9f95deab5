"""How text filters interact: what each removes in every order, and what only it would remove.

The outcome of a document under any order follows from the set of filters that
it fails. Those sets are found once and counted; all orders are then worked out
from the counts, of which there are at most 32 for each part of the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import SPACE_PATTERN

FILTERS = "ABCDE"
#: Bit of the filter that fails documents repeating an earlier one.
REPEATED = 1 << FILTERS.index("E")


def failed_by_text(text: Column) -> Column:
    """The filters that a text fails by itself, one bit each.

    A: under 100 words; B: under 80% of its words are different; C: over 10% of
    its characters are capitals A-Z; D: it holds one of ``# $ % & * |``.
    """
    def bits(words: Column) -> Column:
        different = F.size(F.array_distinct(words))
        fails = [F.size(words) < 100,
                 different * 100 < F.size(words) * 80,
                 F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10,
                 text.rlike("[#$%&*|]")]
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))

    words = F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")
    return F.transform(F.array(words), bits)[0]


def repeating_texts(texts: DataFrame) -> DataFrame:
    """The rows of (id, text, hash, ...) whose exact text a row with a smaller id holds too.

    The other side of the join has one row for each different text, combined
    before the shuffle, so many copies of a text cost no more than their number.
    """
    first = texts.groupBy(F.col("hash").alias("same_hash"), F.col("text").alias("same_text")).agg(
        F.min("id").alias("first_id"))
    same = (F.col("hash") == F.col("same_hash")) & (F.col("text") == F.col("same_text"))
    return texts.join(first, same & (F.col("first_id") < F.col("id")), "left_semi")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """(id, part, failed, rows): the failed filters of each document as bits, and how many rows it has."""
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    own = texts.select("id", "hash", "part", failed_by_text(F.col("text")).alias("failed"), F.lit(1).alias("rows"))
    repeats = repeating_texts(texts).select("id", "hash", "part", F.lit(REPEATED).alias("failed"), F.lit(0).alias("rows"))
    return own.unionByName(repeats).groupBy("id", "hash", "part").agg(
        F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")).drop("hash")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """What every step of every order of the filters does to each part of the corpus.

    One row for each part (a value of ``part_col``, NULL counting as an empty
    text), ``filter_order`` and ``step``, with numbers of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` ones that fail its filter
    but went before, ``unique_fails`` that fail no other filter, and the removed
    ones labelled good or toxic. ``shapley`` adds up what the step's filter
    removes over all orders.

    NULL texts count as empty. Repeated rows count as often as they occur and do
    not repeat each other; rows without an id repeat nothing. Of several labels
    for one id the larger value counts. An empty table gives no rows.
    """
    judged = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = failed_filters(docs, id_col, text_col, part_col).join(judged, "id", "left").groupBy("part", "failed").agg(
        F.sum("rows").alias("docs"),
        F.sum(F.when(F.col("quality") == 1, F.col("rows")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("rows")).otherwise(0)).alias("toxic"))

    orders = ["".join(order) for order in permutations(FILTERS)]
    bit_of = F.create_map(*[F.lit(x) for i, letter in enumerate(FILTERS) for x in (letter, 1 << i)])
    in_order = counts.withColumn("filter_order", F.explode(F.lit(orders))).select(
        "*", F.transform(F.split("filter_order", ""), lambda letter: bit_of[letter]).alias("bits"))
    steps = in_order.select("*", F.posexplode("bits").alias("place", "bit")).withColumn(
        "before", F.aggregate(F.slice("bits", F.lit(1), F.col("place")), F.lit(0), lambda a, b: a.bitwiseOR(b)))

    failed, bit = F.col("failed"), F.col("bit")
    fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(F.col("before")) != 0

    def total(condition: Column, what: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0)).cast("long")

    # A document is removed by whichever of its failed filters comes first: by each in an equal share of orders.
    share = (F.col("docs") * len(orders) / F.bit_count("failed")).cast("long")
    return steps.groupBy("part", "filter_order", (F.col("place") + 1).alias("step")).agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(failed == bit).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"))
