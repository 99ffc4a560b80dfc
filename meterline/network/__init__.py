"""Network and spatial analysis of trips: zone paths and flows, hotspots and zone backfill."""
