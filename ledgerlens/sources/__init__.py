"""Readers for raw dumps and registries, and writers for text reports.

Raw dumps are comma-separated lines with no quoting. They are read as text and
split by hand rather than with the CSV reader: the CSV reader cannot enforce a
field count (with column pruning, a malformed line can count as a row in one
query and not in another), and its casts are too lenient for Wei amounts.
"""
