"""Evaluation metrics for regime predictions, computed per group on any prediction table."""
