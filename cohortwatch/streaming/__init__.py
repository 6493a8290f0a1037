"""Structured Streaming jobs that incrementally update stored tables.

The feeds contain duplicates and rows that arrive weeks late. No data may be lost, so no job uses a
watermark. Each job owns a directory containing its tables and checkpoint. Restarting a job on that
directory resumes from the checkpoint, and replaying a batch is idempotent.
"""
