"""Hourly counts and the reusable DataFrame operators shared by the jobs."""
