"""Models trained on trips: tariffs, quotes, durations, demand, zone segments and anomalies."""
