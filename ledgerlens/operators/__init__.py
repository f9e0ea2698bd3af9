"""DataFrame-to-DataFrame building blocks, grouped by subject.

Operators are lazy: they only declare a plan, so Catalyst can push filters into
the scan, prune columns and plan partial aggregation before every shuffle.
"""
