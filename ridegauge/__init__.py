"""Rental demand analytics, model lifecycle and drift monitoring on Apache Spark."""

__version__ = "0.2.0"
