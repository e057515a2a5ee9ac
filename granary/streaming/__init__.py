"""Incremental versions of the batch load, built on Structured Streaming.

Each job processes the files that have arrived since its last run and then stops. When rerun with the same ``out_dir``,
after a failure or on a schedule, it resumes from its checkpoint. No job sets a watermark, because late-arriving rows
are still valid.
"""
