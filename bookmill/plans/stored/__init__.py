"""Audits, maintenance and exports of the stored tables."""
