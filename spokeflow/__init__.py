"""Bike-share ride analytics on Spark: builds station views and reports from trip files."""

__version__ = "0.1.0"
