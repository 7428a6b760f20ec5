"""Extracts and reports on objects, galleries, web traffic and the crawler."""
