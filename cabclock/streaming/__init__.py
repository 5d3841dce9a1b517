"""Structured Streaming jobs.

Each job takes a streaming DataFrame, its sinks and ``StreamSettings``, and returns the queries it
started. None uses a watermark: a single meter with its clock set years ahead would advance it past
all valid trips, and a backlog may contain trips that are months old.
"""
