"""Coupon A/B test analyses, implemented as functions that take DataFrames and return a DataFrame.

String comparisons are always exact, dates are in UTC, and undefined metrics are null.
"""
