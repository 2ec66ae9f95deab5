"""Credentials in texts: plain secrets, and parts that only count beside their counterparts.

Some secrets give themselves away: values assigned to a telling name, access
keys of a known form, long hexadecimal strings. Others are just long random
strings, user names or addresses, which ordinary text is full of. Such weak
parts are reported only where the parts of one credential stand together: a
name needs a secret near it, a secret a name, and an endpoint both. Near means
within one block of text (no blank line between them) and within a number of
characters, which an interval join finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.columns import let
from starforge.session import materialize

ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
_NAME = r"""(?i:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}"""
_ENDPOINT = r"""(?i:https?|jdbc:[a-z]+|s3|ftp)://[^\x20\x09-\x0D"'<>]+"""
_RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
WEAK_PART = f"{_NAME}|{_ENDPOINT}|{_RANDOM}"
BLANK_LINE = r"\n[\x20\t\r]*\n"

# Kinds in the order in which spans with one start are listed, with their part in a credential.
KINDS = {"assign": "secret", "access": "name", "hex": "secret", "name": "name", "secret": "secret",
         "endpoint": "endpoint"}
NEEDS = {"name": ["secret"], "secret": ["name"], "endpoint": ["name", "secret"]}
#: Characters between the starts of two parts of one credential, at most.
REACH = 300

_SPAN = "struct<start:int,order:int,end:int,kind:string>"


def running_sums(numbers: Column) -> Column:
    """For each element the sum up to it, itself included.

    Summed in stretches of about the square root of the length: appending to one
    list would take time in the square of the length.
    """
    def sums(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    def stretches(width: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / width).cast("int")),
                            lambda i: F.slice(numbers, i * width + 1, width))
        totals = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, x: a + x))
        return let(parts, lambda p: F.flatten(F.zip_with(p, sums(totals, F.lit(0)), lambda part, start: F.when(
            part.isNotNull(), F.slice(sums(part, start), F.lit(2), width)).otherwise(F.array().cast("array<int>")))))

    return F.when(F.size(numbers) == 0, F.array().cast("array<int>")).otherwise(
        let(F.ceil(F.sqrt(F.size(numbers))).cast("int"), stretches))


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (excluded) and ``found`` text of all matches, left to right, in characters."""
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def placed(found: Column) -> Column:
        between = F.transform(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), lambda x: F.length(x))
        ends = running_sums(F.zip_with(between, found, lambda gap, x: gap + F.length(x)))
        return F.when(F.size(found) == 0, none).otherwise(F.zip_with(ends, found, lambda end, x: F.struct(
            (end - F.length(x)).alias("start"), end.alias("end"), x.alias("found"))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _spans(found: Column, kind: Column | str) -> Column:
    def span(m: Column) -> Column:
        name = F.lit(kind) if isinstance(kind, str) else kind(m.found)
        return F.struct(m.start.alias("start"), F.array_position(F.lit(list(KINDS)), name).cast("int").alias("order"),
                        m.end.alias("end"), name.alias("kind"))

    return F.transform(found, span).cast(f"array<{_SPAN}>")


def plain_secrets(text: Column) -> Column:
    """Spans of assigned values (6 characters or more), access keys and hexadecimal strings."""
    assigned = F.filter(matches(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m.found, ASSIGNED, 1)) >= 6)
    return F.array_sort(F.concat(_spans(assigned, "assign"), _spans(matches(text, ACCESS_KEY), "access"),
                                 _spans(matches(text, HEX_STRING), "hex")))


def weak_parts(text: Column) -> Column:
    """Spans of names, endpoints and random-looking strings, which mix capitals, small letters and digits."""
    def kind(found: Column) -> Column:
        return F.when(found.rlike(f"^{_NAME}"), "name").when(found.contains("://"), "endpoint").otherwise("secret")

    mixed = F.filter(matches(text, WEAK_PART), lambda m: (kind(m.found) != "secret") | (
        m.found.rlike("[a-z]") & m.found.rlike("[A-Z]") & m.found.rlike("[0-9]")))
    return _spans(mixed, kind)


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """(key, linked): the weak parts of each text that stand near all their counterparts."""
    part_of = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    every = F.transform(F.concat("plain", "weak"), lambda s: part_of[s.kind])
    possible = found.where((F.size("weak") > 0) & F.array_contains(every, "name") & F.array_contains(every, "secret"))
    parts = possible.select("key", F.explode(F.concat(
        F.transform("plain", lambda s: s.withField("weak", F.lit(False))),
        F.transform("weak", lambda s: s.withField("weak", F.lit(True))),
        F.transform("blank_lines", lambda b: F.struct(
            b.alias("start"), F.lit(0).alias("order"), b.alias("end"), F.lit("").alias("kind"),
            F.lit(False).alias("weak"))))).alias("span")).select("key", "span.*")
    in_text = Window.partitionBy("key").orderBy("start", "order")
    placed = parts.select(
        "*", part_of[F.col("kind")].alias("part"), F.floor(F.col("start") / reach).alias("cell"),
        F.count_if(F.col("kind") == "").over(in_text).alias("scope"),
        F.max(F.when(~F.col("weak"), F.col("end"))).over(in_text).alias("plain_end"))
    # A weak part that begins inside a plain secret is the same secret again.
    placed = placed.where((F.col("kind") != "") & ~(F.col("weak") & F.coalesce(
        F.col("plain_end") > F.col("start"), F.lit(False))))
    needs = F.create_map(*[x for part, wanted in NEEDS.items() for x in (F.lit(part), F.lit(wanted))])
    wanting = placed.where("weak").select(
        "key", "scope", "start", "order", "end", "kind", F.size(needs[F.col("part")]).alias("needed"), "cell",
        F.explode(needs[F.col("part")]).alias("part"))
    wanting = wanting.withColumn("cell", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])))
    others = placed.select("key", "scope", "part", "cell", F.col("start").alias("other_start"))
    a, b = wanting.alias("a"), others.alias("b")
    near = F.expr(" AND ".join(f"a.{c} = b.{c}" for c in ("key", "scope", "part", "cell"))) & (
        F.abs(F.col("a.start") - F.col("b.other_start")) <= reach)
    spans = ["start", "order", "end", "kind"]
    complete = a.join(b, near, "left_semi").groupBy("key", *spans, "needed").agg(
        F.count_distinct("part").alias("found")).where("found = needed")
    return complete.groupBy("key").agg(F.collect_list(F.struct(*spans)).alias("linked"))


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     reach: int = REACH) -> DataFrame:
    """(id, plain, linked): the plain secrets of each text, and the weak parts of its credentials.

    Both are lists of spans (``start``, ``end`` excluded, ``kind``) in
    characters, by start and then kind. Every row has its own result, repeated
    ones too. NULL and empty texts have no spans, and NULL ids stay.
    """
    text = F.coalesce(text_col, F.lit(""))
    found = materialize(docs.select(
        F.col(id_col).alias("id"),
        F.struct(F.xxhash64(id_col, text), F.xxhash64(text, id_col)).alias("key"),
        plain_secrets(text).alias("plain"), weak_parts(text).alias("weak"),
        F.transform(matches(text, BLANK_LINE), lambda m: m.start).alias("blank_lines")))
    joined = found.join(_linked(found, reach), "key", "left")
    linked = F.array_sort(F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")))
    return joined.select(F.col("id").alias(id_col), "plain", linked.alias("linked"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
