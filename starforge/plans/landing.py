"""What landed when: new and repeated order lines per file, and revenue by how late lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import dates
from starforge.plans.gold import gold_fact_order_items
from starforge.plans.quality import quarantine_reasons
from starforge.plans.silver import ORDER_KEY, clean_order_fields


def landing_file_report(raw_items: DataFrame) -> DataFrame:
    """Rows, new keys, repeated rows and quarantined rows of each landed order file.

    A key is new in the first file that holds it, by landing date (files without
    one last) and then by path. Every key is reduced to that file before it is
    shuffled, so the new keys of all files add up to the silver order lines.
    """
    landed = dates.landing_date("source_file")
    rows = raw_items.select("source_file", F.lit(1).alias("rows"), F.lit(0).alias("new_keys"),
                            (F.size(quarantine_reasons(raw_items)) > 0).cast("int").alias("quarantined"))
    first = raw_items.groupBy(*ORDER_KEY).agg(
        F.min(F.struct(landed.isNull().alias("undated"), landed.alias("landed"), "source_file")).alias("first"))
    keys = first.select("first.source_file", F.lit(0).alias("rows"), F.lit(1).alias("new_keys"),
                        F.lit(0).alias("quarantined"))
    files = rows.unionByName(keys).groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.sum("new_keys").alias("new_keys"), F.sum("quarantined").alias("quarantined_rows"))
    return files.select("source_file", landed.alias("landing_date"), "rows", "new_keys",
                        (F.col("rows") - F.col("new_keys")).alias("repeated_rows"), "quarantined_rows")


def revenue_by_landing_lag(raw_items: DataFrame) -> DataFrame:
    """Lines and net INR per order month and days between order and landing, with the share landed by then.

    Copies of a line in several files are one line, landed with the first of
    them; a correction is a line of its own. Lines without an order date or a
    dated file are left out. ``landed_share`` reaches 1 at a month's largest lag.
    """
    fields = [c for c in raw_items.columns if c != "source_file"]
    lines = raw_items.groupBy(*fields).agg(F.min(dates.landing_date("source_file")).alias("landed"))
    typed = lines.withColumns(clean_order_fields(lines))
    priced = gold_fact_order_items(typed, ["transaction_date", "net_amount_inr", "landed"])
    per_lag = (priced.where(F.col("transaction_date").isNotNull() & F.col("landed").isNotNull())
               .groupBy(dates.month_label("transaction_date").alias("month"),
                        F.datediff("landed", "transaction_date").alias("days_late"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount_inr").alias("net_amount_inr")))
    month = Window.partitionBy("month")
    so_far = month.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_lag.withColumn("landed_share", F.sum("lines").over(so_far) / F.sum("lines").over(month))
