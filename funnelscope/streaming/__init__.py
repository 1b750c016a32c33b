"""Streaming jobs that incrementally update tables as files arrive.

Each job processes the available files, updates its tables under `target` and returns the result.
With `poll_seconds` it runs continuously instead. When restarted on the same target, it resumes
from its checkpoint. Edits can arrive months late and must not be dropped, so no job sets a
watermark: batch sizes, arrival order and restarts never change the result.
"""
