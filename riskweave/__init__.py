"""Spark jobs for credit-risk feature engineering and default prediction on lending data."""

__version__ = "0.1.0"
