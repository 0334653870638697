"""Batch operators: cleaning, fences, metrics, lap series, rankings and the name registry."""
