"""Delivery, campaign, clickstream and order analytics for a meal-kit shop, on PySpark."""

__version__ = "0.1.0"
