"""Operators that map DataFrames to DataFrames or fitted state, independent of paths and storage."""
