"""Structured Streaming jobs: the same results as the batch jobs, kept current as rows arrive.

Each job reads an input table as a stream of Parquet files, checkpoints
its progress (and state) to a folder the caller names, and writes to a
table a later batch job can read. Restarting with the same checkpoint
folder resumes where the last run stopped.
"""
