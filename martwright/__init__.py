"""Spark data warehouse jobs for market data, sessions, insurance churn and article search."""

__version__ = "0.1.0"
