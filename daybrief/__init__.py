"""Daily product analytics over a feed log and a message log, on Apache Spark."""

__version__ = "0.1.0"
