"""Turn raw CSV deliveries into clean, audited, normalized tables with Spark."""

__version__ = "0.1.0"
