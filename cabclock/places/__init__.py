"""Spatial demand analysis of trip origins and destinations.

Trips are aggregated to counts per grid cell before any join or ranking, so even a taxi stand with
a third of all pickups causes no data skew.
"""
