"""Structured Streaming versions of the daily jobs.

Every job reads sale lines (or staged loads) as a file stream, keeps its
progress in a checkpoint folder, and writes each micro-batch with
``foreachBatch`` into folders keyed by the batch id. A replayed batch (after
a crash between writing and committing) overwrites its own folder, so a
restart neither loses nor double counts rows.
"""
