"""Incremental table updates from the update feeds, without a full reload.

Feeds can contain duplicate and out-of-order records. Every job here is idempotent, and an
interrupted job leaves its table unchanged.
"""
