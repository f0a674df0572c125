"""Output writers. None of them overwrites or deletes files written by an earlier run."""
