"""Distinct person counts and approximate aggregates based on bounded-size sketches."""
