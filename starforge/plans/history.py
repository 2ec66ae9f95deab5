"""Dated versions of customers over successive full deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.gold import region_of
from starforge.sources.named_tables import NamedTables

FIELDS = ["phone", "country_code", "country", "state"]
VERSION = "customer_id string, phone string, country_code string, country string, state string, region string, " \
          "valid_from date, valid_to date"


def merge_delivery(history: DataFrame, delivery: DataFrame, on: date) -> DataFrame:
    """``history`` after the full ``delivery`` of the day ``on``, which has one row per customer.

    A customer that is new or differs in a field gets a version from that day
    on; the version before it ends there, as does that of a customer no longer
    delivered. NULL equals NULL. Delivering the same rows again changes nothing,
    and a version corrected on its own first day is replaced.

    Only current versions meet the delivery, in one join on the customer.
    """
    day = F.lit(on).cast("date")
    fields = F.struct(*FIELDS)
    current = history.where("valid_to IS NULL").select("customer_id", fields.alias("old"), "region", "valid_from")
    delivered = delivery.select("customer_id", fields.alias("new"), region_of("country", "state").alias("new_region"))
    both = current.join(delivered, "customer_id", "full_outer")
    had, has = F.col("valid_from").isNotNull(), F.col("new_region").isNotNull()
    same = had & has & F.col("old").eqNullSafe(F.col("new"))

    def version(values: str, region: str, start, end):
        return F.struct("customer_id", *[F.col(f"{values}.{f}").alias(f) for f in FIELDS], F.col(region).alias("region"),
                        start.alias("valid_from"), end.cast("date").alias("valid_to"))

    kept = F.when(had & (same | (F.col("valid_from") < day)),
                  version("old", "region", F.col("valid_from"), F.when(~same, day)))
    added = F.when(has & ~same, version("new", "new_region", day, F.lit(None)))
    versions = both.select(F.explode(F.array_compact(F.array(kept, added))).alias("v")).select("v.*")
    return history.where("valid_to IS NOT NULL").unionByName(versions)


def store_delivery(tables: NamedTables, delivery: DataFrame, on: date) -> DataFrame:
    """Merge a delivery into the stored customer history; return the history with ``is_current``."""
    stored = (tables.read("gold", "customer_history") if tables.exists("gold", "customer_history")
              else tables.spark.createDataFrame([], VERSION))
    merged = tables.write(merge_delivery(stored, delivery, on), "gold", "customer_history")
    return merged.withColumn("is_current", F.col("valid_to").isNull().cast("int"))
