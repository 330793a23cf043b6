"""Readers and writers: Parquet layers, workbooks, delimited dumps and relational databases."""
