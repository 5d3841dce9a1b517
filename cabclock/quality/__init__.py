"""Data quality checks on delivered files and trips, to assess the reliability of hourly counts."""
