"""Streaming jobs that incrementally maintain stored matrices, products and statistics.

Each job keeps its tables and checkpoint under one folder. When restarted with that folder, it
resumes from the checkpoint with exactly-once semantics.
"""
