"""Data quality audits that report what the loads would drop, reject or double-count, and what to fix."""
