"""The gold layer: reports and precomputed tables on trips, routes, fares and demand."""
