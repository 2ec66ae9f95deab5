"""starforge: a Spark-native retail star-schema builder.

Raw CSV-style feeds (order lines, products, brands, categories, customers,
calendar) are loaded into a bronze layer with row lineage, cleaned and
deduplicated into silver, and modelled into gold dimensions and an order-line
fact with discount, tax and INR conversion. Stored replies of three daily JSON
feeds (air quality, market prices, picture of the day) are validated and
landed as one document per feed and day.

Every rule is a Column or DataFrame function built from Spark built-ins, so
Catalyst can prune, push down and fuse whole chains of them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
