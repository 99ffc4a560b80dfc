"""BI semantic model over bronze trips: default aggregates, statistics and row-level security."""
