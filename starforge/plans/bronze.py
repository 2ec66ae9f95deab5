"""Bronze layer: raw feed rows exactly as landed, plus lineage.

Nothing is trimmed, filtered or deduplicated. Each function takes the feed
already bound to its declared fields (see :mod:`starforge.sources.feeds`) with
its ``source_file`` column and adds ``ingested_at``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starforge.sources import schemas
from starforge.sources.feeds import with_lineage


def _bronze(feed: DataFrame, schema, as_of: datetime | None) -> DataFrame:
    cols = [f.name for f in schema.fields] + ["source_file"]
    return with_lineage(feed.select(*cols), as_of)


def bronze_brands(feed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return _bronze(feed, schemas.BRANDS, as_of)


def bronze_categories(feed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return _bronze(feed, schemas.CATEGORIES, as_of)


def bronze_products(feed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Weight and length stay text; width, height and rating count are typed on read."""
    return _bronze(feed, schemas.PRODUCTS, as_of)


def bronze_customers(feed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return _bronze(feed, schemas.CUSTOMERS, as_of)


def bronze_calendar(feed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The date and day name stay text; year, quarter and week are typed on read."""
    return _bronze(feed, schemas.CALENDAR, as_of)


def bronze_order_items(feed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """All 13 order-line fields as text, the landing file and the load time."""
    return _bronze(feed, schemas.ORDER_ITEMS, as_of)


BUILDERS = {
    "brands": bronze_brands,
    "categories": bronze_categories,
    "products": bronze_products,
    "customers": bronze_customers,
    "calendar": bronze_calendar,
    "order_items": bronze_order_items,
}
