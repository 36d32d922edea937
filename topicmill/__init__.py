"""Topic classification and word statistics for news archives, on Apache Spark."""

__version__ = "0.1.0"
