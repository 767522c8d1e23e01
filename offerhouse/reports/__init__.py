"""Reporting tables for the dashboards: offers by location, sector and employment terms."""
