"""Models fitted to trip data with a few grouped aggregations: forecasts, quotes and fault scores."""
