"""Structured Streaming versions of the loads.

Each stream reads files as they appear, handles every micro-batch with the
same idempotent load as the batch job (``foreachBatch``), and keeps its
progress in a checkpoint folder, so a stopped stream resumes where it left off
and a replayed micro-batch adds nothing twice.
"""
