"""Approximate reports based on compact, mergeable sketches."""
