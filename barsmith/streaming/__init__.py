"""Structured Streaming jobs that incrementally update stored tables.

Bars can arrive months late and be restated, so no watermark would be safe and none is used. State is
kept in stored tables instead, and every micro-batch is applied idempotently. Together with the query
checkpoint, this lets a job stop at any point and resume without losing or duplicating rows.

Each job returns a ``DataStreamWriter``: the caller sets the trigger and starts the query.
"""
