"""Operators: DataFrame-to-DataFrame transforms and reports over order data."""
