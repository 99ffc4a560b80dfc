"""Data sources and storage: input tables, raw files and the warehouse."""
