"""Brewline: an Apache Spark order data platform for a coffee shop chain, from point of sale to reporting."""

__version__ = "0.1.0"
