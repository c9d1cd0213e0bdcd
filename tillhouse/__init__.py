"""A retail data warehouse with bronze, silver and gold layers, built with Spark."""

__version__ = "0.1.0"
