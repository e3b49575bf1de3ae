"""Structured Streaming jobs over table files arriving in a folder.

Each job reads new Parquet files of one table with its declared schema, keeps
its progress (and aggregation state) in a checkpoint folder, and writes
through ``foreachBatch`` sinks that are idempotent per batch id, so a restart
after a stop resumes where it left off without losing or repeating rows.
"""
