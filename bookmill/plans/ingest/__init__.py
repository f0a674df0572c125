"""The ingest job: read launches and books, and write headers, entries, runs and outcomes."""
