"""Warehouse jobs.

Every job is a function ``job(spark, source, warehouse=None, *, options)`` that returns a
DataFrame. It loads the tables and delegates to the DataFrame transformations defined alongside it.
"""
