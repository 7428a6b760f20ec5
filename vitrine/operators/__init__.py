"""Reusable DataFrame transformations. Each assumes data skew: a single key may hold a large share of all rows."""
