"""Gold layer: the product, customer and date dimensions and the order-line fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import dates, money
from starforge.functions.flags import membership_flag, presence_flag
from starforge.functions.numbers import parse_decimal, percent_text, price_text, scrubbed_text
from starforge.operators.dedup import deduplicate
from starforge.operators.joins import attach_parent
from starforge.plans.silver import ORDER_KEY, clean_order_fields
from starforge.sources.lookups import (DEFAULT_REGION, NOT_AVAILABLE, SALES_REGIONS,
                                       WEEKEND_DAYS, region_rows)

DIM_PRODUCT_COLUMNS = [
    "product_id", "sku", "category_code", "category_name", "brand_code", "brand_name", "color",
    "size", "material", "weight_grams", "length_cm", "width_cm", "height_cm", "rating_count",
    "source_file", "ingested_at"]


def gold_dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Flatten product -> brand -> category; names not found become 'Not Available'.

    Brands first pair with their category (inner join, so a brand with an
    unknown category drops out of the pairing); every product is then kept and
    matched on its brand code. The category name is the brand's category's,
    while ``category_code`` stays the product's own. Silver brands and
    categories hold one row per code, so no product row is repeated. The
    pairing has a row per brand, which adaptive execution broadcasts when small.
    """
    cats = categories.select(F.col("category_code").alias("brand_category"), "category_name")
    pairs = attach_parent(
        brands.select("brand_code", "brand_name", F.col("category_code").alias("brand_category")),
        cats, "brand_category").select("brand_code", "brand_name", "category_name")
    joined = products.join(pairs, "brand_code", "left")
    return joined.select(*[
        F.coalesce(F.col(c), F.lit(NOT_AVAILABLE)).alias(c) if c in ("brand_name", "category_name")
        else F.col(c) for c in DIM_PRODUCT_COLUMNS])


def lookup_region(country, state, regions: dict = SALES_REGIONS) -> Column:
    """Sales region of an exact, case-sensitive (country, state) pair; NULL when not listed.

    The pairs form a literal map keyed by the pair, evaluated inside the
    projection: no join and no shuffle of the customer table. A pair with a
    NULL part never matches.
    """
    pairs = []
    for c, s, r in region_rows(regions):
        pairs += [F.struct(F.lit(c).alias("country"), F.lit(s).alias("state")), F.lit(r)]
    key = F.struct(F.col(country).alias("country"), F.col(state).alias("state"))
    return F.when(F.col(country).isNotNull() & F.col(state).isNotNull(),
                  F.try_element_at(F.create_map(*pairs), key))


def region_of(country, state, regions: dict = SALES_REGIONS) -> Column:
    """Sales region of a (country, state) pair; pairs not listed give 'Other'."""
    return F.coalesce(lookup_region(country, state, regions), F.lit(DEFAULT_REGION))


def gold_dim_customers(customers: DataFrame, regions: dict = SALES_REGIONS) -> DataFrame:
    """Silver customers with their sales region; country and state move to the front."""
    return customers.select("country", "state", "customer_id", "phone", "country_code",
                            "source_file", "ingested_at",
                            region_of("country", "state", regions).alias("region"))


def gold_dim_date(calendar: DataFrame) -> DataFrame:
    """Date key, month name and weekend flag (from the day name as given)."""
    return calendar.select(
        dates.date_key("date").alias("date_id"), "date", "year",
        dates.month_name("date").alias("month_name"), "day_name",
        membership_flag("day_name", WEEKEND_DAYS).alias("is_weekend"),
        "quarter", "week", "ingested_at", "source_file")


FACT_COLUMNS = [
    "date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id", "seq_no",
    "product_id", "channel", "coupon_code", "coupon_flag", "unit_price_currency", "quantity",
    "unit_price", "gross_amount", "discount_percent", "discount_amount", "tax_amount",
    "net_amount", "net_amount_inr"]


# Order-line fields that each fact column is computed from, where that is not the field of the same name.
_GROSS = ["quantity", "unit_price"]
_NET = [*_GROSS, "discount_pct", "tax_amount"]
FACT_INPUTS = {
    "date_id": ["dt"],
    "transaction_date": ["dt"],
    "transaction_ts": ["order_ts"],
    "transaction_id": ["order_id"],
    "seq_no": ["item_seq"],
    "coupon_flag": ["coupon_code"],
    "gross_amount": _GROSS,
    "discount_percent": ["discount_pct"],
    "discount_amount": [*_GROSS, "discount_pct"],
    "net_amount": _NET,
    "net_amount_inr": [*_NET, "unit_price_currency"],
}
# Fields in which lines with the same key differ: corrections change quantity or price, and
# lines without an order id are told apart by their time.
VERSION_FIELDS = ["dt", "order_ts", "quantity", "unit_price"]


def fact_from_bronze(bronze_items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the fact straight from bronze order lines, reading only the fields they need.

    The fields are chosen before lines are deduplicated, so no other column is
    read or shuffled. The fields in which lines of one key differ are always
    among them: reports on different columns then keep the same line.
    """
    needed = {*ORDER_KEY, *VERSION_FIELDS}.union(*(FACT_INPUTS.get(c, [c]) for c in columns))
    one = deduplicate(bronze_items.select(*[c for c in bronze_items.columns if c in needed]), ORDER_KEY)
    return gold_fact_order_items(one.withColumns(clean_order_fields(one)), columns)


def _fact_projection(items: DataFrame, amounts: dict, net_inr: Column, price: Column,
                     pct: Column, tax: Column, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    computed = {
        "date_id": dates.date_key("dt"),
        "transaction_date": F.col("dt"),
        "transaction_ts": F.col("order_ts"),
        "transaction_id": F.col("order_id"),
        "seq_no": F.col("item_seq"),
        "coupon_flag": presence_flag("coupon_code"),
        "unit_price": price,
        "discount_percent": pct,
        "tax_amount": tax,
        "net_amount_inr": net_inr,
        **amounts,
    }
    return items.select(*[computed.get(c, F.col(c)).alias(c) for c in columns])


def gold_fact_order_items(items: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """The order-line fact (or only some of its columns) from silver order lines, in IEEE double.

    gross = quantity * price; discount = ceil(gross * pct / 100); net = gross -
    discount + tax; INR = ceil(net * rate) with the rate of the trimmed,
    upper-cased currency (NULL for unpriced ones). A pure projection: the rate
    lookup is a literal map, so the fact adds no join or shuffle.
    """
    amounts = money.line_amounts("quantity", "unit_price", "discount_pct", "tax_amount")
    net_inr = money.convert_currency(amounts["net_amount"], money.rate_for("unit_price_currency"))
    return _fact_projection(items, amounts, net_inr, F.col("unit_price"),
                            F.col("discount_pct"), F.col("tax_amount"), columns)


def gold_fact_order_items_exact(items: DataFrame) -> DataFrame:
    """The same fact with exact decimal money, parsed from the raw text of silver's rules.

    ``items`` must still hold the raw text of price, discount and tax (a
    deduplicated bronze frame whose other fields are already typed); the
    decimals are read from the same cleaned text as the double fact.
    """
    price = parse_decimal(price_text("unit_price_raw"), 18, 4)
    pct = parse_decimal(percent_text("discount_pct_raw"), 9, 4)
    tax = scrubbed_text("tax_amount_raw").try_cast(money.EXACT_PRICE)
    amounts = money.exact_line_amounts("quantity", price, pct, tax)
    rate = money.rate_for("unit_price_currency", exact=True)
    net_inr = F.ceil(F.try_multiply(amounts["net_amount"], rate)).try_cast("bigint")
    return _fact_projection(items, amounts, net_inr, price, pct, tax)


def exact_fact_from_bronze(bronze_items: DataFrame) -> DataFrame:
    """The exact-decimal fact straight from bronze order lines.

    Lines are deduplicated on the raw key as in silver; the raw price,
    discount and tax text is kept beside the parsed fields so the decimals are
    read from the same cleaned text as the doubles.
    """
    one = deduplicate(bronze_items, ORDER_KEY)
    raw = one.withColumns({f"{c}_raw": F.col(c) for c in ("unit_price", "discount_pct", "tax_amount")})
    return gold_fact_order_items_exact(raw.withColumns(clean_order_fields(raw)))
