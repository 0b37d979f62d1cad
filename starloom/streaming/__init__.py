"""Structured Streaming jobs for incoming extract files and update feeds.

Duplicates and late records can arrive after weeks and no row may be dropped, which rules out
watermarks. Without them, Spark's per-key state would grow without bound. Jobs therefore keep their
state in tables and apply each micro-batch idempotently, so that replays are safe.
"""
