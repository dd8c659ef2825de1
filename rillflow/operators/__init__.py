"""Operators: plain functions from DataFrames to DataFrames that compose with ``df.transform``."""
