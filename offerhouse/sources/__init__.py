"""Readers and writers for raw tables, landed pages, the postal code file and stored tables."""
