"""Ingestion of landed pages, listings and the postal code file into stored tables."""
