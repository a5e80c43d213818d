"""Distributions, business questions, views and reports over the de-identified persons table."""
