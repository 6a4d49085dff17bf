"""Structured Streaming versions of the ingest and maintenance jobs.

Each job reads a folder that deliveries land in, processes them in
micro-batches and writes with ``foreachBatch``.  Every write of a batch goes
to a place named by the batch id (or replaces a whole snapshot), so when a
batch is replayed after a failure it overwrites its own earlier output and
nothing is counted twice.  Progress lives in the query's checkpoint folder,
so a stopped job resumes where it left off.
"""
