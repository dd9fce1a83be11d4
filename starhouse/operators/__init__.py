"""Domain-agnostic DataFrame operators that take column names as arguments.

Each is designed for skewed input, where a single key may account for a third of all rows.
"""
