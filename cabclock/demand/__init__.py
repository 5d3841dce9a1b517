"""Demand over time: hourly counts by date and weekday, and per-hour trip metrics."""
