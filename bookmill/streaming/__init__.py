"""Structured Streaming jobs.

Each `start_` function takes streaming DataFrames and keeps tables in a store up to date. Late rows are never
dropped, and every write is a keyed upsert, so reprocessing a micro-batch after a restart is idempotent.
The entry points that take (spark, data_dir) replay a data folder's tables through these jobs.
"""
