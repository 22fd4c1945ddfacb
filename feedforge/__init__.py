"""Turn messy spreadsheet exports into clean, keyed tables on Spark, and keep them up to date."""

__version__ = "0.1.0"
