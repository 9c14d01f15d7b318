"""Distributed operators: sliding counts, rankings, sequence patterns, lateness, sketches."""
