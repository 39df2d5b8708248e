"""Structured Streaming versions of the feed jobs.

Every job reads a folder of feed files as a stream, keeps its progress in a
checkpoint folder, and writes from ``foreachBatch`` in a way keyed by the
batch id, so a batch replayed after a stop changes nothing.
"""
