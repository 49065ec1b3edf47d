"""Train-movement ingestion, warehousing and punctuality analytics on PySpark."""

__version__ = "0.1.0"
