"""Structured Streaming versions of the batch jobs.

Spark checkpoints each stream's progress and may replay a micro-batch after a failure. Every
batch is therefore written by key, which makes replays idempotent.
"""
