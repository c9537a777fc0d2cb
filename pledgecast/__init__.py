"""Prepare crowdfunding campaign data and predict which campaigns get funded, on Apache Spark."""

__version__ = "0.1.0"
