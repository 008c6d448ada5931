"""Cohort, campaign and referral analytics for a retail shop, built on PySpark."""

__version__ = "0.1.0"
