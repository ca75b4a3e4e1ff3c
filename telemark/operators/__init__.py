"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, rows are not deduplicated, names are matched exactly, null keys form
their own group, and results are unordered. Windows such as "the last hour" include both bounds.
"""
