"""A job-offer warehouse on Apache Spark: ingestion, modelling, data quality and analytics."""

__version__ = "0.1.0"
