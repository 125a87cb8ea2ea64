"""Structured Streaming jobs that keep results current as source rows arrive.

Every job reads its sources as file streams in arrival order, keeps its
progress in a checkpoint folder, and writes committed snapshots to a
``ParquetTarget``. Stopping a job at any point and starting it again with the
same checkpoint gives the same final tables as one uninterrupted run.
"""
