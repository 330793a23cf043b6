"""Features and forecasts for monthly time series.

Entries are first aggregated to one row per series, with its monthly values in a small array.
Models are column expressions over those rows, so any number of series can be fitted in parallel.
"""
