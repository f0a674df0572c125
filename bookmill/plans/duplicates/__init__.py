"""Duplicate detection for payments and books."""
