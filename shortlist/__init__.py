"""Shortlist: profile, prepare, rank, evaluate and export competing loan offers on Spark."""

__version__ = "0.1.0"
