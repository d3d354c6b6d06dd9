"""Incremental jobs on Structured Streaming.

Each job reads a folder that new files arrive in, keeps its progress in a
checkpoint folder and writes a table that readers can query at any time.
Stopping and restarting a job neither loses nor repeats input: the file
source's offsets and (where used) the state store are committed with every
micro-batch, and every write is keyed by its batch so a replayed batch cannot
be counted twice.  Nothing is ever deleted.
"""
