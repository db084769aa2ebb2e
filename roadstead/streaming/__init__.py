"""Structured Streaming jobs that ingest files from landing folders.

Rows may arrive days late and must still be processed, so no job uses a watermark. History is stored
in Parquet tables partitioned by event time, and each micro-batch accesses only the periods it needs.
Each job stores its checkpoint inside its output folder to keep the two in sync.
"""
