"""Incremental order-line ingestion from landing files with Structured Streaming.

Landing files are CSV order lines (13 text fields with a header) in dated
folders; ``source_file`` is each file's path relative to the landing root.
Every query runs with a checkpoint in the cluster's shared folder, so a stop
and restart at any point neither repeats nor loses rows:

* bronze appends each micro-batch through the file sink, whose commit log
  makes the append exactly-once;
* the fact removes repeated raw keys across all batches with streaming
  deduplication, whose key state lives in the checkpoint (RocksDB when the
  session uses the recommended settings) and is never expired, so lines that
  land weeks late are still matched and kept;
* hourly revenue keeps one aggregate per hour window in state and rewrites
  the (calendar-bounded) window table after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.plans import gold, silver
from starforge.sources import schemas
from starforge.sources.feeds import CSV_OPTIONS, bind_by_position, relative_path, source_path

ORDER_KEY = ["order_id", "item_seq"]


def landing_stream(spark: SparkSession, landing_dir: str, landing_root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed order-line CSV files under ``landing_dir`` (any depth of dated
    folders) as a stream of text rows with ``source_file`` relative to ``landing_root``.

    Files are found by a recursive listing filtered on the ``.csv`` suffix,
    which is far cheaper than expanding a multi-level glob on every trigger.
    """
    reader = (spark.readStream.schema(schemas.text_schema(schemas.ORDER_ITEMS))
              .options(**CSV_OPTIONS)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(landing_dir)
    return raw.select(*bind_by_position(raw, schemas.ORDER_ITEMS),
                      relative_path(source_path(), landing_root).alias("source_file"))


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_bronze(lines: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append landed lines to the bronze table; ``ingested_at`` is the micro-batch time."""
    writer = (lines.withColumn("ingested_at", F.current_timestamp())
              .writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if available_now:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()


def deduplicated_fact(lines: DataFrame) -> DataFrame:
    """The order-line fact of a stream, each raw (order_id, item_seq) kept once over all batches."""
    first_seen = lines.dropDuplicates(ORDER_KEY).withColumn("ingested_at", F.current_timestamp())
    typed = first_seen.withColumns(silver.clean_order_fields(first_seen))
    return gold.gold_fact_order_items(typed)


def stream_fact(lines: DataFrame, table_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append new fact lines to the gold table as files land."""
    writer = (deduplicated_fact(lines).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if available_now:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()


def hourly_revenue(fact: DataFrame) -> DataFrame:
    """Lines and net INR per one-hour window of the order time (NULL times left out)."""
    return (fact.where(F.col("transaction_ts").isNotNull())
            .groupBy(F.window("transaction_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount_inr").alias("net_amount_inr"))
            .select(F.col("w.start").alias("hour_start"), "lines", "net_amount_inr"))


def stream_hourly_revenue(lines: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the hourly window table current; late lines update their own window.

    Window aggregates stay in state without a watermark, so no line is ever
    dropped for lateness; the table is rewritten from the complete state
    after each batch (one row per hour that has lines).
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (hourly_revenue(deduplicated_fact(lines)).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    if available_now:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()
