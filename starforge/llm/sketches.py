"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest 64-bit hashes of a document's distinct word
shingles, ascending. Sketches of parts merge into the sketch of the whole, and
two sketches estimate how much two documents have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.columns import SPACE_PATTERN, SPACES, let

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The hash of every shingle of ``shingle_words`` words, repeats included.

    A text with fewer words is one shingle; a NULL, empty or blank text has none.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))

    def hashes(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda x, i: F.xxhash64(
            x, *[F.get(h, i + j) for j in range(1, shingle_words)]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def smallest(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of a set of shingle hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of one text; empty for a text without words."""
    return smallest(shingle_hashes(text, shingle_words), size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of all shingles that two sketches stand for."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 when neither has any."""
    def share(union: Column) -> Column:
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union))

    return let(merge(a, b, size), share)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    largest = F.element_at(a, -1) / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``; 1 when ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


_BYTES_PER_RANGE = 16 << 20
_ROWS_PER_RANGE = 50_000
#: Beyond this many, ranges grow instead: the list of their starts is part of every task.
_MOST_RANGES = 1 << 16
_DRAWN_PER_RANGE = 32


def _range_starts(docs: DataFrame, id_col: str, text_col: str) -> list[int]:
    """The first id of each range: ids that occur, about evenly spaced, for so much text or so many rows."""
    size, count, low = docs.agg(F.sum(F.octet_length(text_col)), F.count(F.lit(1)), F.min(id_col)).first()
    ranges = min(_MOST_RANGES, 1 + max((size or 0) // _BYTES_PER_RANGE, count // _ROWS_PER_RANGE))
    if low is None or ranges == 1:
        return [] if low is None else [low]
    share = min(1.0, _DRAWN_PER_RANGE * ranges / count)
    drawn = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30))).agg(
        F.sort_array(F.collect_set(id_col))).first()[0]
    return sorted({low, *(drawn[i * len(drawn) // ranges] for i in range(1, ranges) if drawn)})


def _constant(ids: list[int]) -> Column:
    """An array of ids that takes one place in the plan, however long it is."""
    return F.split(F.lit(",".join(map(str, ids))), ",").cast("array<bigint>") if ids else (
        F.array().cast("array<bigint>"))


def with_next_document(docs: DataFrame, id_col: str, text_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the next document by ascending id; after the last comes the first.

    Ids are cut into ranges of a few megabytes of text or some ten thousand
    rows. Each range is ordered on its own, and its first document is also
    handed to the range before it as a guest. NULL ids come last; rows with
    equal ids follow by the hash of their text.
    """
    starts = _range_starts(docs, id_col, text_col)
    # Two short searches instead of one long one: among every step-th start, then between two of them.
    step = max(1, int(len(starts) ** 0.5))
    key = F.col(id_col)
    rows = docs.withColumn("skip", F.greatest(F.lit(0), F.size(F.filter(
        _constant(starts[::step]), lambda s: s <= key)) - 1) * step)
    near = F.slice(_constant(starts), F.col("skip") + 1, F.lit(step))
    last = max(1, len(starts))
    rows = rows.withColumn("range", F.when(key.isNull(), last).otherwise(
        F.col("skip") + F.size(F.filter(near, lambda s: s <= key))))
    opens = F.coalesce(F.array_contains(near, key), F.lit(not starts))
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    before = F.struct(F.when(F.col("range") == 1, last).otherwise(F.col("range") - 1).alias("range"),
                      F.lit(True).alias("guest"))
    placed = rows.withColumn("place", F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("place.range").orderBy(
        "place.guest", F.col(id_col).asc_nulls_last(), F.xxhash64(text_col))
    return (placed.select(*docs.columns, "place", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("NOT place.guest").drop("place"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        size: int = SKETCH_SIZE) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edited text has the last quarter of the characters replaced by as many
    (or all) first ones of the next document by ascending id. NULL texts count
    as empty. ``near_edited`` and ``near_next`` estimate the resemblance of the
    document's shingles to those of the edited text and of the next document;
    ``kept_edited`` and ``kept_next`` estimate which share of the document's
    shingles those texts hold, and ``distinct_shingles`` how many it has.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("sketch", sketch(F.col("text"), size))
    paired = with_next_document(texts, "doc_id", "text", ["text", "sketch"])
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("next_text", quarter))
    paired = paired.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited"), size))
    return paired.select(
        F.col("doc_id").alias(id_col), F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), size).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), size).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch"), size).alias("kept_edited"),
        containment(F.col("sketch"), F.col("next_sketch"), size).alias("kept_next"),
        distinct_shingles(F.col("sketch"), size).alias("distinct_shingles"))
