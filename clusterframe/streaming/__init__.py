"""Structured Streaming versions of the feed and scoring jobs.

Each job reads Parquet files as they arrive in a folder, keeps its progress
and state in a checkpoint folder, and writes to a sink that tolerates a
replayed micro-batch: Spark's file sink (exactly-once through its commit
log) or an idempotent merge into an atomically committed table. Stopping a
job at any point and starting it again with the same checkpoint resumes
without loss or repeats.
"""
