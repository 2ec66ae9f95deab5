"""Fixed lookup data of the retail model, as plain Python values.

They are small by construction (tens of entries), so they are applied as
literal expressions or broadcast tables rather than shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# INR per unit of each priced currency, as of 2025-10-15.
INR_RATES = {
    "INR": 1.00,
    "AED": 24.18,
    "AUD": 57.55,
    "CAD": 62.93,
    "GBP": 117.98,
    "SGD": 68.18,
    "USD": 88.29,
}

# Sales region of each (country, state) pair; any other pair is 'Other'.
SALES_REGIONS = {
    "India": {
        "West": ["MH", "GJ", "RJ"],
        "South": ["KA", "TN", "TS", "AP", "KL"],
        "North": ["UP", "WB", "DL"],
    },
    "Australia": {
        "SouthEast": ["VIC"],
        "West": ["WA"],
        "East": ["NSW"],
        "NorthEast": ["QLD"],
    },
    "United Kingdom": {
        "England": ["ENG"],
        "Wales": ["WLS"],
        "Northern Ireland": ["NIR"],
        "Scotland": ["SCT"],
    },
    "United States": {
        "NorthEast": ["MA", "NJ", "NY"],
        "South": ["FL", "TX"],
        "West": ["CA"],
    },
    "United Arab Emirates": {
        "Abu Dhabi": ["AUH"],
        "Dubai": ["DU"],
        "Sharjah": ["SHJ"],
    },
    "Singapore": {
        "Singapore": ["SG"],
    },
    "Canada": {
        "West": ["BC", "AB"],
        "East": ["ON", "QC", "NS"],
        "Other": ["IL"],
    },
}
DEFAULT_REGION = "Other"

# Category aliases seen in the brand feed.
CATEGORY_ALIASES = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}

# Misspelt product materials.
MATERIAL_FIXES = {"Coton": "Cotton", "Ruber": "Rubber", "Alumium": "Aluminium"}

# Quantities written as words.
QUANTITY_WORDS = {"Two": "2"}

# Sales channel display names.
CHANNEL_NAMES = {"web": "Website", "app": "Mobile"}

# Day names that make a weekend.
WEEKEND_DAYS = ["Saturday", "Sunday"]

# Name given to a product's brand or category when none can be found.
NOT_AVAILABLE = "Not Available"

# Storage folder prefix and file stem of each daily feed's snapshots.
SNAPSHOT_NAMES = {
    "aqi": ("AQI_Data", "aqi_data"),
    "mandi": ("Mandi_Data", "mandi_data"),
    "nasa": ("Nasa_data", "nasa_data"),
}


# Daily fetch time of each feed, UTC (hour, minute).
FETCH_SCHEDULE_UTC = {"aqi": (13, 30), "mandi": (13, 30), "nasa": (14, 28)}


def region_rows(regions: dict = SALES_REGIONS) -> list[tuple[str, str, str]]:
    """Flatten the nested region mapping to (country, state, region) rows, one per leaf."""
    return [(country, state, region)
            for country, by_region in regions.items()
            for region, states in by_region.items()
            for state in states]


def lookup_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small joinable table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def region_table(spark: SparkSession, regions: dict = SALES_REGIONS) -> DataFrame:
    return lookup_table(spark, region_rows(regions), "country string, state string, region string")


def rate_table(spark: SparkSession, rates: dict = INR_RATES) -> DataFrame:
    return lookup_table(spark, rates.items(), "currency string, rate double")
