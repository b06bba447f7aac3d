"""Structured Streaming jobs: file ingestion, upserts and windowed totals.

Each job reads files as they arrive under an inbox folder, keeps its progress
in a checkpoint, and writes every micro-batch idempotently, so a batch that
Spark replays after a failure leaves the target as it was.
"""
