"""Sampling and sketches for fast approximate queries with known error bounds."""
