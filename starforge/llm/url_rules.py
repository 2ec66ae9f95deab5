"""Allow and block rules for URLs, applied by hash look-up.

A rule names a host and the start of a path. It fits every URL on that host or
a subdomain of it whose path starts with the rule's path. As in safe-browsing
lists, each URL is expanded into its possible host-suffix and path-prefix
expressions, the expressions meet the rules on a short hash prefix, and the
full digest confirms each meeting. The longest fitting rule decides.

Only expressions as long as some rule are made, so their number depends on the
rules and not on the length of a URL. Each distinct URL is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import ascii_lower

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _expressions(host: Column, path: Column, shapes: Column) -> Column:
    """The host-suffix and path-prefix pairs of a URL that are as long as some rule."""
    def fits(shape: Column) -> Column:
        n = shape["host_chars"]
        before = F.length(host) - n
        whole_labels = (before == 0) | (F.substring(host, before, F.lit(1)) == ".")
        return (before >= 0) & whole_labels & (F.length(path) >= shape["path_chars"])

    return F.transform(F.filter(shapes, fits), lambda s: F.struct(
        F.right(host, s["host_chars"]).alias("host_part"),
        F.left(path, s["path_chars"]).alias("path_part")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; ``rule`` is host and path
    of the deciding rule, NULL where none fits and ``verdict`` is ``default``.
    Of rules with equal length the one with the longer host decides, then
    ``block`` over ``allow``. URLs that are NULL or have no ``://`` have an
    empty host and path. Columns of ``pages`` with the names of new columns are
    replaced; all others and all rows stay.
    """
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"), _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    listed = listed.withColumn("prefix", F.left("rule_digest", F.lit(_PREFIX_DIGITS)))
    shapes = listed.agg(F.collect_set(F.struct(F.length("rule_host").alias("host_chars"),
                                               F.length("rule_path").alias("path_chars"))))
    urls = pages.select(F.col(url_col).alias("seen")).where("seen IS NOT NULL").distinct()
    urls = urls.select("seen", url_host(F.col("seen")).alias("host"), url_path(F.col("seen")).alias("path"),
                       shapes.scalar().alias("shapes"))
    expanded = urls.select("seen", F.inline(_expressions(F.col("host"), F.col("path"), F.col("shapes"))))
    expanded = expanded.withColumn("digest", _digest(F.col("host_part"), F.col("path_part")))
    fitting = expanded.withColumn("prefix", F.left("digest", F.lit(_PREFIX_DIGITS))).join(listed, "prefix")
    # The digest covers host and path joined; equal hosts make the split point agree as well.
    fitting = fitting.where("digest = rule_digest AND host_part = rule_host")
    best = fitting.groupBy("seen").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("chars"),
        F.length("rule_host").alias("host_chars"), F.col("rule_verdict"),
        F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c.lower() not in new]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(url_col).alias("url_seen"))
    return rows.join(best, F.col("url_seen") == F.col("seen"), "left").select(
        "row.*", url_host(F.col("url_seen")).alias("host"), url_path(F.col("url_seen")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
