"""Structured Streaming jobs that keep the mart's tables and counts current between monthly runs.

Corrections can arrive weeks late and must still be applied, so no job uses a watermark. Results
depend only on which rows have arrived, not on arrival order, batch boundaries or restarts.

Each job returns a `DataStreamWriter` with its sink and checkpoint configured. The caller sets the
trigger and starts the query.
"""
