"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive weeks late and must never be dropped, so no watermark can be used to evict state.
State is therefore kept in the stored tables rather than in executor state stores: each micro-batch is
aggregated independently and merged in a single commit named after the batch.
"""
