"""Spark jobs for daily currency rates and live crypto price ticks."""

__version__ = "0.1.0"
