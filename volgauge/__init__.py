"""Volatility features, regime labels and regime models for market price bars, on Apache Spark."""

__version__ = "0.1.0"
