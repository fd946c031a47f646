"""Compute indicators, buy signals and backtests from daily price bars with Apache Spark."""

__version__ = "0.1.0"
