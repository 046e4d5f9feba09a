"""Demand-response analytics on Spark: cleaning, linking, customer baselines and settlement."""

__version__ = "0.1.0"
