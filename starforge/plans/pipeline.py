"""Entry points that store the layers: full refreshes, merges and partition refreshes.

Each layer is read back from the stored table of the layer before, which
cuts the lineage between layers and lets a stopped run resume: a table
whose commit marker exists is not rebuilt, and the run's load time is kept in
the lake so that the resumed tables carry the same times as the finished ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import parse_date, ORDER_DATE_FORMAT
from starforge.plans import gold, silver
from starforge.plans.star import Star
from starforge.sources.lake import Lake
from starforge.sources.named_tables import NamedTables

DIMENSION_FEEDS = ["brands", "categories", "products", "customers", "calendar"]
DIMENSION_TABLES = ([("bronze", f) for f in DIMENSION_FEEDS] + [("silver", f) for f in DIMENSION_FEEDS]
                    + [("gold", "dim_products"), ("gold", "dim_customers"), ("gold", "dim_date")])
ORDER_TABLES = [("bronze", "order_items"), ("silver", "order_items"), ("gold", "fact_order_items")]
STAR_TABLES = ([("bronze", f) for f in DIMENSION_FEEDS + ["order_items"]]
               + [("silver", f) for f in DIMENSION_FEEDS + ["order_items"]]
               + [("gold", "dim_products"), ("gold", "dim_customers"), ("gold", "dim_date"),
                  ("gold", "fact_order_items")])

COUNT_SCHEMA = "layer string, table_name string, row_count bigint"


def build_table(star: Star, lake: Lake, layer: str, name: str) -> DataFrame:
    """The frame of one table, built from the stored tables of the layer before."""
    if layer == "bronze":
        return star.bronze(name)
    if layer == "silver":
        stored = lake.read("bronze", name)
        if name == "order_items":
            return silver.silver_order_items(stored, star.as_of)
        return silver.BUILDERS[name](stored)
    if name == "dim_products":
        return gold.gold_dim_products(lake.read("silver", "products"), lake.read("silver", "brands"),
                                      lake.read("silver", "categories"))
    if name == "dim_customers":
        return gold.gold_dim_customers(lake.read("silver", "customers"))
    if name == "dim_date":
        return gold.gold_dim_date(lake.read("silver", "calendar"))
    if name == "fact_order_items":
        return gold.gold_fact_order_items(lake.read("silver", "order_items"))
    raise ValueError(f"unknown table {layer}.{name}")


def refresh(star: Star, lake: Lake | NamedTables, tables: Sequence[tuple[str, str]], resume: bool = True) -> DataFrame:
    """Build ``tables`` in order, replacing each whole; return their stored row counts.

    With ``resume`` (the default) tables already completed in this lake are
    kept, so a restart after a stop finishes only the missing ones with the
    same load time; named tables are always replaced, so they take no ``resume``.
    The stored fact's row count is checked against silver.
    """
    star.as_of = lake.start_run(star.as_of) if resume else (star.as_of or datetime.now().astimezone())

    def store(table: tuple[str, str]) -> int:
        layer, name = table
        if resume and lake.exists(layer, name):
            stored = lake.read(layer, name)
        else:
            stored = lake.write(build_table(star, lake, layer, name), layer, name)
        return stored.count()

    # Tables of one layer do not read each other, so they are built as concurrent
    # Spark jobs; each layer starts once the layer it reads is stored.
    counts = {}
    for layer in ("bronze", "silver", "gold"):
        batch = [t for t in tables if t[0] == layer]
        with ThreadPoolExecutor(max_workers=max(1, len(batch))) as pool:
            for table, n in zip(batch, pool.map(store, batch)):
                counts[table] = n
    counts = {t: counts[t] for t in tables}
    if ("gold", "fact_order_items") in counts:
        expected = counts.get(("silver", "order_items"), lake.read("silver", "order_items").count())
        if counts[("gold", "fact_order_items")] != expected:
            raise RuntimeError("stored fact row count differs from silver order lines")
    rows = [(layer, name, n) for (layer, name), n in counts.items()]
    return star.spark.createDataFrame(rows, COUNT_SCHEMA)


# Silver feeds that each gold table reads.
GOLD_INPUTS = {
    "dim_products": ["products", "brands", "categories"],
    "dim_customers": ["customers"],
    "dim_date": ["calendar"],
    "fact_order_items": ["order_items"],
}


def tables_for(layer: str, name: str) -> list[tuple[str, str]]:
    """The table and the stored tables of earlier layers that it is built from, in build order."""
    feeds = GOLD_INPUTS.get(name, [name])
    earlier = {"bronze": [], "silver": ["bronze"], "gold": ["bronze", "silver"]}[layer]
    return [(lay, feed) for lay in earlier for feed in feeds] + [(layer, name)]


def store_table(star: Star, tables: NamedTables, layer: str, name: str) -> DataFrame:
    """Store one table and the layers it reads (each replaced whole); return it read back."""
    refresh(star, tables, tables_for(layer, name), resume=False)
    return tables.read(layer, name)


# -- incremental loads -------------------------------------------------------------------------

RAW_ITEM_SEQ = "item_seq_text"


def _silver_with_raw_key(bronze: DataFrame, as_of: datetime | None) -> DataFrame:
    """Silver order lines that also keep the raw line-number text, the second half of the raw key."""
    return silver.silver_order_items(bronze.withColumn(RAW_ITEM_SEQ, F.col("item_seq")), as_of)


def merge_by_key(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` replace stored rows with the same key (NULL matching NULL);
    new keys are inserted and stored keys absent from ``incoming`` stay.

    One null-safe anti join on the keys (hash-partitioned, or broadcast by
    adaptive execution when the increment is small) and a union.
    """
    cond = [stored[k].eqNullSafe(incoming[k]) for k in keys]
    kept = stored.join(incoming.select(*keys), cond, "left_anti")
    return kept.unionByName(incoming)


def upsert_silver_order_items(tables: NamedTables, bronze_increment: DataFrame,
                              as_of: datetime | None = None) -> DataFrame:
    """Merge a batch of landed order lines into the stored silver table by raw key.

    The increment is deduplicated by raw (order_id, item_seq) text and parsed
    like silver; a key it holds replaces the stored row, a new key is added.
    Merging the same increment again changes nothing but the processing time
    of its rows. The merged rows are written once, to files of their own, and
    then take the table's name: a stop before that leaves the table as it was.
    """
    incoming = _silver_with_raw_key(bronze_increment, as_of)
    current = tables.read("silver", "order_items")
    merged = merge_by_key(current, incoming.select(*current.columns), ["order_id", RAW_ITEM_SEQ])
    return tables.write(merged, "silver", "order_items")


def initial_silver_order_items(tables: NamedTables, bronze_initial: DataFrame,
                               as_of: datetime | None = None) -> DataFrame:
    """First load of the silver order lines that later merges update."""
    return tables.write(_silver_with_raw_key(bronze_initial, as_of), "silver", "order_items", merge_schema=False)


def visible_silver(stored: DataFrame) -> DataFrame:
    """The silver order-line columns, without the merge key's raw text."""
    return stored.drop(RAW_ITEM_SEQ)


def initial_fact_load(lake: Lake, bronze_initial: DataFrame) -> DataFrame:
    """Build the fact from the initial files and store it partitioned by ``date_id``."""
    fact = gold.gold_fact_order_items(silver.silver_order_items(bronze_initial))
    return lake.write(fact, "gold", "fact_order_items", partition_by=["date_id"], merge_schema=False)


def refresh_fact_dates(lake: Lake, bronze_all: DataFrame, bronze_increment: DataFrame) -> DataFrame:
    """Rewrite only the ``date_id`` partitions in which the increment has lines.

    Those partitions are rebuilt from every landed raw row of their dates
    (both the earlier files and the increment); all other partitions are not
    touched. The touched dates are bounded by the calendar, and the raw rows
    are reduced to them with a semi join before the deduplication shuffle.
    """
    day = parse_date("dt", ORDER_DATE_FORMAT)
    touched = bronze_increment.select(day.alias("_day")).distinct()
    rows = bronze_all.withColumn("_day", day)
    of_touched = rows.join(touched, rows["_day"].eqNullSafe(touched["_day"]), "left_semi").drop("_day")
    fact = gold.gold_fact_order_items(silver.silver_order_items(of_touched))
    return lake.overwrite_partitions(fact, "gold", "fact_order_items", ["date_id"])


def write_partitioned(lake: Lake, df: DataFrame, layer: str, name: str,
                      partition_col, partition_name: str) -> DataFrame:
    """Store ``df`` partitioned by a derived column; return it read back without that column."""
    stored = lake.write(df.withColumn(partition_name, partition_col), layer, name,
                        partition_by=[partition_name])
    return stored.drop(partition_name)
