"""Streaming ingestion and incremental aggregates with exactly-once results.

Sources are read with Structured Streaming's file source; each micro-batch is
merged by key into a landed table and the affected aggregate partitions are
recomputed from it, so a restart from the checkpoint neither loses nor
double-counts rows, whatever order and however late rows arrive.
"""
