"""Tests for the corpus operators, mostly against reference implementations that process one document at a time."""
