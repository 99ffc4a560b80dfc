"""Data quality: profiling, referential integrity, reconciliation, outliers and monitoring."""
