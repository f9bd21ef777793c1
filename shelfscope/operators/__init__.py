"""Reusable DataFrame operators: cleaning, aggregation, periods, outliers."""
