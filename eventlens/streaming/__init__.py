"""Structured Streaming runners for the plans.

The plans are written once on DataFrames; these runners feed them from file
or topic streams with checkpoints, and write results so that a replayed
micro-batch changes nothing: keyed tables and per-batch outputs are stored as
versions named after the batch id, a replay writes a new attempt of the same
version, and readers take the newest finished attempt. Nothing already
written is deleted.
"""
