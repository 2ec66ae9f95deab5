"""DataFrame operators: projections, deduplication, joins, graphs and order statistics."""
