"""Readers for books, manifests and Parquet tables."""
