"""Jobs that ingest API responses and manually maintained files into tables."""
