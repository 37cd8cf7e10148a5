"""Structured Streaming jobs over the listing feed.

Each job reads the feed as a file stream with the declared schema, keeps its
progress in a checkpoint folder, and writes either an append-only table
(exactly once, through the file sink or idempotent per-batch writes) or the
latest complete result of a running aggregate.
"""
