"""Mixing sources to target weights.

Every source gets a target of words: a share of all words, split by weight and
held to a number of passes over the source, with what one source cannot take
shared out again among the others. Within a source the documents are ordered by
a hash of their row, which is a random order that reruns repeat. The running
sum of words along that order says where the target cuts the source: whole
passes take every document, the last pass takes documents up to the cut, and
the document at the cut gives just the words that are missing.

The order is never made in one place. Hash keys are spread evenly, so equal
ranges of keys hold equal shares of a source however large it is; each range is
sorted on its own and starts from the sum of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.columns import WORD_PATTERN, word_count

_ROWS_PER_RANGE = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_passes: float) -> DataFrame:
    """(source_key, source, source_size, target) from rows of ``source_key``, ``source``, ``source_size``.

    Weights repeat over the sources in code-point order, NULL last. With c the
    most that a source can take and w its weight, the target is min(c, w * level)
    where the level makes the targets add up. For every split of the sources,
    ordered by c / w, into full and open ones, (total - c of the full) / (w of
    the open) is at most that level, and the right split reaches it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.select("*", weight.alias("weight"),
                            (F.col("source_size") * float(max_passes)).alias("most"))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before = F.coalesce(F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(min(share, max_passes))
    level = weighted.withColumn("level", (total - before) / still_open)
    return level.select("source_key", "source", "source_size", F.least(
        F.col("most"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_passes: float = 2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (a struct of the ``keep`` columns) and what the mix takes.

    ``size`` is the document's number of words (0 for NULL), ``source_size`` and
    ``target`` belong to its source, and ``taken`` is the number of its words in
    the mix, repeats counted: the targets, rounded to whole words, are met
    exactly. NULL is a source of its own. Rows that repeat exactly are ordered
    among themselves at random, which cannot be seen in the result.
    """
    if min(weights) <= 0:
        raise ValueError("weights must be above 0; leave out the documents of a source that is not wanted")
    kept = [F.col(f"`{c}`") for c in (keep if keep is not None else docs.columns)]
    ranges = max(1, docs.count() // _ROWS_PER_RANGE)
    rows = docs.select(
        F.struct(*kept).alias("row"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source_key"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(id_col, text_col).alias("key"))
    rows = rows.withColumn("range", F.floor((F.col("key") / 2.0 ** 64 + 0.5) * ranges))
    sums = rows.groupBy("source_key", "range").agg(
        F.min("source").alias("source"), F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(
        sums.groupBy("source_key").agg(F.min("source").alias("source"), F.sum("range_size").alias("source_size")),
        weights, share, max_passes)
    starts = sums.select("source_key", "range", "range_start").join(
        targets.drop("source"), "source_key")
    in_order = Window.partitionBy("source_key", "range").orderBy("key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(starts, ["source_key", "range"]).withColumn(
        "start", F.col("range_start") + F.sum("size").over(in_order) - F.col("size"))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.try_divide(budget, F.col("source_size")), F.lit(0)).cast("long")
    rest = budget - passes * F.col("source_size") - F.col("start")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("row", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, text_col: str = "text", pass_col: str | None = None, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document once for each time it is taken.

    The one document of a source at the cut appears with its first words up to
    the cut, joined by single spaces. Documents without words take nothing and
    are left out. ``pass_col`` names a column that tells the copies of a document
    apart, numbered from 1; it takes the place of a column of that name.
    """
    planned = mix_sources(docs, text_col=text_col, **options)
    copies = F.when(F.col("taken") > 0, F.sequence(
        F.lit(1), F.ceil(F.col("taken") / F.col("size")))).otherwise(F.array().cast("array<bigint>"))
    out = planned.select("row", "size", "taken", F.explode(copies).alias("nth"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("nth") - 1) * F.col("size"))
    text = F.col(f"row.`{text_col}`")
    words_of = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    cut = F.array_join(F.slice(words_of, 1, F.col("words").cast("int")), " ")
    number = [F.col("nth").cast("int").alias(pass_col)] if pass_col else []
    return out.withColumn("words", words).select(*[
        (F.when(F.col("words") == F.col("size"), text).otherwise(cut) if c == text_col
         else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != pass_col], *number)
