"""Structured Streaming jobs.

A job either processes the available data and returns, or runs `live` until stopped. In both modes
it resumes from its checkpoint and writes micro-batches idempotently, so restarts neither lose nor
duplicate data. The built-in runs replay a raw table in batches, restarting between them.
"""
