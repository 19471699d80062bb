"""Structured Streaming jobs.

Most jobs apply the batch operators to each micro-batch and persist their state in tables. This keeps
streaming and batch semantics identical and lets a hot account be split across tasks, which is not
possible with per-key state.
"""
