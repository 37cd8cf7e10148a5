"""Readers and writers for the listing feed and the city lists."""

from proplens.sources.tables import read_city_lists, read_listings, read_table

__all__ = ["read_city_lists", "read_listings", "read_table"]
