"""A finance warehouse on Spark: ledger, customer and revenue facts, and the reports on them."""

__version__ = "0.1.0"
