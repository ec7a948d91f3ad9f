"""Structured Streaming versions of the jobs.

Each ``start_*`` function takes a stream and an output directory and returns the running query. The
checkpoint is stored in the same directory, so a restarted query resumes where it stopped. No query
sets a watermark, so late records are never dropped.
"""
