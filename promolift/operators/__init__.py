"""Skew-resistant operators that keep results exact and partitions balanced in the presence of hot keys."""
