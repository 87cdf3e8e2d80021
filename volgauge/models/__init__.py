"""Volatility and volatility regime models."""
