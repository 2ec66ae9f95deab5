"""Reading raw feeds: positional binding, typed fields and row lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from starforge.functions.numbers import parse_double, parse_int
from starforge.sources.schemas import text_schema


def _typed(c: Column, dtype) -> Column:
    text = c.cast("string")
    if isinstance(dtype, IntegerType):
        return parse_int(text)
    if isinstance(dtype, DoubleType):
        return parse_double(text)
    return text


def bind_by_position(df: DataFrame, schema: StructType) -> list[Column]:
    """Columns for the declared fields, taken by position from ``df``.

    Text fields are copied unchanged; int and double fields must hold a plain
    number (optional minus sign, digits, and for doubles one optional decimal
    point with digits), anything else becomes NULL.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"feed has {len(df.columns)} columns, {len(schema.fields)} declared")
    return [_typed(df[src], field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)]


# How landed CSV files are written: quotes inside a quoted field are doubled, and such a
# field may hold line breaks. Nothing between two commas is NULL, "" is an empty text; the
# reader tells them apart only when NULL has a mark of its own, here one that no text consists of.
# Batch and streaming readers share these settings.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "mode": "PERMISSIVE", "nullValue": "\0",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def source_path() -> Column:
    """The path of the file each row was read from, as it is named on disk (not percent-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_path(path: Column, root: str | None) -> Column:
    """The part of a file path after ``root``; the whole path when no root is given."""
    if not root:
        return path
    return F.substring_index(path, root.rstrip("/") + "/", -1)


def read_table_feed(spark: SparkSession, path: str, schema: StructType,
                    lineage_column: str | None = None, relative_to: str | None = None) -> DataFrame:
    """A feed stored as Parquet: declared fields by position plus ``source_file``.

    ``source_file`` is the feed's own lineage column when it records the
    landing file of each row, otherwise the path of the file the row was read
    from.
    """
    raw = spark.read.parquet(path)
    source = (F.col(lineage_column) if lineage_column
              else relative_path(source_path(), relative_to))
    return raw.select(*bind_by_position(raw, schema), source.alias("source_file"))


def read_csv_feed(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                  relative_to: str | None = None) -> DataFrame:
    """All CSV files under ``path`` (a folder or a pattern): header skipped, fields bound by position.

    Every field is read as text (padding kept) and typed by the same rules as
    :func:`bind_by_position`, so a bad typed field becomes NULL.
    """
    raw = (spark.read.schema(text_schema(schema))
           .options(**CSV_OPTIONS, recursiveFileLookup=True, sep=sep).csv(path))
    source = relative_path(source_path(), relative_to)
    return raw.select(*bind_by_position(raw, schema), source.alias("source_file"))


def read_unquoted_lines(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                        relative_to: str | None = None) -> DataFrame:
    """Lines of all files under ``path`` whose fields are separated but never quoted, headers skipped.

    A line with as many fields as declared fills them by position, as text; an
    empty field is NULL. Any other line leaves them all NULL and is kept whole in
    ``broken_line``, which is NULL for good lines.
    """
    declared = text_schema(schema).add("broken_line", "string")
    raw = (spark.read.schema(declared).option("columnNameOfCorruptRecord", "broken_line")
           .csv(path, sep=sep, header=True, quote="", mode="PERMISSIVE", recursiveFileLookup=True))
    good = F.col("broken_line").isNull()
    return raw.select(*[F.when(good, F.col(f.name)).alias(f.name) for f in schema.fields],
                      relative_path(source_path(), relative_to).alias("source_file"), "broken_line")


def load_time(as_of: datetime | None = None) -> Column:
    """The run's load time: a fixed instant when given, else the query's start time."""
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def with_lineage(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``ingested_at``, one load time shared by every row of the run."""
    return df.withColumn("ingested_at", load_time(as_of))


def feed_path(source_dir: str, name: str) -> str:
    """Location of a named feed table inside a folder of Parquet feeds."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
