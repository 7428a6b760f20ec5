"""Data sources and storage: input tables, the web API, CSV files and warehouse tables."""
