"""Structured Streaming jobs: running account totals, continuous import, incremental reconciliation.

Each job reads Parquet files landing in a folder, keeps its progress in a checkpoint folder and
writes results under a state folder, so it can be stopped and restarted at any point.
"""
