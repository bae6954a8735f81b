"""Streaming jobs.

Each is a ``StreamJob`` that runs on a live stream and resumes after a restart. The corresponding ``stream_*``
function replays a dataset's stored messages through the job and returns the result.
"""
