"""Electricity-market analytics on Apache Spark.

The library lands market readings as CSV, processes them through raw, cleaned and curated tables,
and joins them to postcode solar capacity and station weather, to show where rooftop solar drives
daytime demand to its minimum and which weather conditions amplify the effect.
"""

__version__ = "0.2.0"
