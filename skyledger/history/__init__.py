"""Snapshot history analysis: fetches, revisions and point-in-time state.

These functions take *landed rows*: raw rows together with the ``snapshot_path`` of their file.
"""
