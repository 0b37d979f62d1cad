"""Diagnostic queries for inspecting a snapshot and individual load steps.

Use them to check a new delivery or investigate an unexpected metric. Each shows the effect of a
single rule on a whole table, usually with the raw value next to the result.
"""
