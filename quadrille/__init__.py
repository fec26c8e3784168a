"""Spark jobs for word similarity, flight delays, topic classification and specimen clustering."""

__version__ = "0.1.0"
