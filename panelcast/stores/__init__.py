"""Persistent result stores, updated incrementally by both batch and streaming jobs.

Every ``merge`` is idempotent and can be rerun after an interruption at any point, so retrying a
streaming micro-batch is safe.
"""
