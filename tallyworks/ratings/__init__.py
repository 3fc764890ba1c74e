"""Movie ratings: tables over raw text, reports, merges and models.

The ratings, viewers and movies tables have no key constraints, so any of them may contain nulls,
duplicates and orphaned ids. Each function documents how it handles these.
"""
