"""Data quality checks for the collection, grouped by table."""
