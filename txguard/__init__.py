"""Velocity features, anomaly models and live scoring for instant payments, on Apache Spark."""

__version__ = "0.1.0"
