"""Structured Streaming jobs that incrementally update stored results and resume exactly where they stopped.

Each job is a class that runs on any streaming DataFrame. A companion function ``(spark, data, out_dir=None)``
backfills the job from the shop's stored tables and returns its result.
"""
