"""Dimension table maintenance. Surrogate keys never change once assigned."""
