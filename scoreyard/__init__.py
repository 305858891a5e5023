"""Train models on tables and files, and serve them on message streams, with Apache Spark."""

__version__ = "0.1.0"
