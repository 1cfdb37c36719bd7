"""Reusable, table-agnostic DataFrame transformations.

Operators take the columns that identify a series as `keys`, so the same call works for four hubs or every node.
"""
