"""Geospatial analysis of offers by coordinates, independent of administrative boundaries."""
