"""Structured Streaming jobs. None uses a watermark, because log rows can arrive weeks late and must not be dropped.

Each job stores its tables and checkpoint in one folder. Restarting with the same folder resumes from the checkpoint,
and batch writes are idempotent.
"""
