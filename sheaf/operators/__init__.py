"""Relational operators per domain, each a function of DataFrames returning a DataFrame."""
