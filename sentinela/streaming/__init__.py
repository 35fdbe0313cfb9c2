"""Structured Streaming jobs: continuous archive ingest and change-feed upsert.

Both keep their progress in a checkpoint folder, so a stopped query
restarts where it left off without losing or repeating input.
"""
