"""Structured Streaming jobs over landing order rows.

Every job reads a stream of order rows, keeps its progress in a checkpoint
folder, and writes to a sink that is safe to replay, so a job stopped at any
point and started again with the same checkpoint neither loses nor repeats a
row.  The registered jobs drain what has landed with ``availableNow`` and then
read their result table back.
"""
