"""Batch jobs that ingest incoming data or persist results. All are idempotent and safe to restart.

Jobs that persist results take an ``out_dir``. If omitted, they write to the application's scratch
directory, which is suitable for trial runs.
"""
