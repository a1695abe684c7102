"""Operators: pure functions from DataFrames to DataFrames (checks, scoring, reports)."""
