"""The whole star schema as lazily built frames over one folder of raw feeds.

Nothing here is stored: each accessor returns a plan that Catalyst fuses
with whatever consumes it. A report names the fact columns it uses, so that only
the feed columns behind them are read and shuffled, once, to deduplicate lines.
"""

from __future__ import annotations

import functools
import hashlib
import inspect
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starforge.functions import dates, flags, money, numbers, text
from starforge.operators import dedup, frames, joins
from starforge.plans import bronze, gold, silver
from starforge.session import prepare_session
from starforge.sources import lookups, schemas
from starforge.sources.feeds import feed_path, read_table_feed
from starforge.sources.lake import Lake, files_fingerprint

RAW_TABLES = ["order_items", "products", "brands", "categories", "customers", "calendar",
              "api_responses"]


GOLD_TABLES = ["fact_order_items", "dim_products", "dim_customers", "dim_date"]


# Everything that decides what the tables hold: a mended rule in any of these makes stored tables outdated.
RULE_MODULES = [bronze, silver, gold, dates, flags, money, numbers, text, dedup, frames, joins, schemas, lookups]


@functools.cache
def _code_fingerprint() -> str:
    return hashlib.sha1("".join(map(inspect.getsource, RULE_MODULES)).encode("utf-8")).hexdigest()


def rules_fingerprint() -> str:
    """Fingerprint of the code and the lookup values (rates, regions, aliases, names) that build the tables."""
    values = {name: value for name, value in vars(lookups).items() if name.isupper()}
    return hashlib.sha1(f"{_code_fingerprint()} {values}".encode("utf-8")).hexdigest()


def feeds_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Fingerprint of the raw feed files in ``source_dir`` and of the rules applied to them."""
    files = files_fingerprint(spark, [feed_path(source_dir, name) for name in RAW_TABLES])
    return f"{files}-{rules_fingerprint()[:12]}"


def published_star(spark: SparkSession, source_dir: str) -> "StoredStar | None":
    """The gold tables a full refresh published for exactly these feed files, if any."""
    lake = Lake.published(spark, feeds_fingerprint(spark, source_dir))
    if lake is None or not all(lake.exists("gold", t) for t in GOLD_TABLES):
        return None
    return StoredStar(lake)


class Star:
    """Raw feeds in ``source_dir`` (one Parquet table per feed) and the layers built on them.

    When a full refresh has published a star for exactly these feed files
    (same names, sizes and modification times), the fact and dimensions are
    read from its stored gold tables instead of being rebuilt: refresh once,
    report many times. ``reuse_published=False``, or a fixed ``as_of``,
    always builds from the feeds.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: datetime | None = None,
                 reuse_published: bool = True):
        prepare_session(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._reuse = reuse_published and as_of is None
        self._published = None
        self._looked_up = False

    @property
    def _stored(self) -> "StoredStar | None":
        """The published star for these feeds, looked up once and only when the gold layer is asked for.

        The lookup lists the feed files to fingerprint them, so jobs that only
        read the feeds never pay for it.
        """
        if self._reuse and not self._looked_up:
            self._published = published_star(self.spark, self.source_dir)
            self._looked_up = True
        return self._published

    def raw(self, name: str) -> DataFrame:
        """A table exactly as given."""
        return self.spark.read.parquet(feed_path(self.source_dir, name))

    def feed(self, name: str) -> DataFrame:
        """A retail feed bound by position to its declared fields, with ``source_file``."""
        lineage = "source_file" if name == "order_items" else None
        return read_table_feed(self.spark, feed_path(self.source_dir, name), schemas.FEEDS[name],
                               lineage_column=lineage)

    def responses(self) -> DataFrame:
        raw = self.raw("api_responses")
        return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name)
                            for f in schemas.API_RESPONSES.fields])

    def bronze(self, name: str) -> DataFrame:
        return bronze.BUILDERS[name](self.feed(name), self.as_of)

    def silver(self, name: str) -> DataFrame:
        if name == "order_items":
            return silver.silver_order_items(self.bronze(name), self.as_of)
        return silver.BUILDERS[name](self.bronze(name))

    def fact(self, *columns: str) -> DataFrame:
        """The order-line fact, or only ``columns`` of it, which reads and shuffles fewer feed columns."""
        if self._stored:
            return self._stored.fact().select(*columns or ["*"])
        return gold.fact_from_bronze(self.bronze("order_items"), columns or gold.FACT_COLUMNS)

    def dim_products(self) -> DataFrame:
        if self._stored:
            return self._stored.dim_products()
        return gold.gold_dim_products(self.silver("products"), self.silver("brands"),
                                      self.silver("categories"))

    def dim_customers(self) -> DataFrame:
        if self._stored:
            return self._stored.dim_customers()
        return gold.gold_dim_customers(self.silver("customers"))

    def dim_date(self) -> DataFrame:
        if self._stored:
            return self._stored.dim_date()
        return gold.gold_dim_date(self.silver("calendar"))


class StoredStar:
    """The gold tables of a refreshed lake, read back instead of rebuilt.

    Reports take the fact and dimensions as DataFrames, so on a schedule the
    star is refreshed once and every report scans only the stored columns it
    needs, e.g. ``reports.revenue_by_day(StoredStar(lake).fact())``.
    """

    def __init__(self, lake):
        self.lake = lake

    def fact(self) -> DataFrame:
        return self.lake.read("gold", "fact_order_items")

    def dim_products(self) -> DataFrame:
        return self.lake.read("gold", "dim_products")

    def dim_customers(self) -> DataFrame:
        return self.lake.read("gold", "dim_customers")

    def dim_date(self) -> DataFrame:
        return self.lake.read("gold", "dim_date")
