"""Order ingestion, star-schema warehouse and sales analytics for a marketplace, built on Spark."""

__version__ = "0.1.0"
