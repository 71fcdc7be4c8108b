"""Structured Streaming jobs that incrementally update stored results as files arrive.

``streams`` starts the queries, and ``backfills`` replays historical data through them.
"""
