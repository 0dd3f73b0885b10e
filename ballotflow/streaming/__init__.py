"""Structured Streaming versions of the live reports.

Every query reads new files appended to a folder, keeps its progress and
state in a checkpoint folder (so a restart resumes without losing or
double-counting rows) and maintains a Parquet result table. Queries run with
``availableNow`` triggers by default: each start consumes what has arrived
and stops, which suits scheduled catch-up runs; pass another trigger for a
long-running query.
"""
