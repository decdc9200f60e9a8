"""Evaluate A/B-tested coupon campaigns over order data with PySpark."""

from promolift.campaign import Campaign

__all__ = ["Campaign"]
