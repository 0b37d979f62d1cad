"""Table-agnostic DataFrame operators that take column names as arguments.

All operators are designed for skewed data, where a single key may account for a third of all rows.
"""
