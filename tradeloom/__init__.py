"""Trade-stream analytics on Spark: ingestion, reference data, clustering and reports."""

__version__ = "0.1.0"
