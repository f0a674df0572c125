"""Models trained on the tables. Each is saved to a folder and loaded from there for inference."""
