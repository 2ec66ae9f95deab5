"""Feeds, stored layers and fixed lookups."""
