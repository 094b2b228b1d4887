"""Readers and writers for input tables, job outputs and incrementally updated tables."""
