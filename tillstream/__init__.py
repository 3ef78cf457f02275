"""Commerce event analytics on Apache Spark: from raw topics to gold tables, reports and models."""

__version__ = "0.1.0"
