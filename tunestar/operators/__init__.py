"""Reusable DataFrame operators: keyed merges, dense ids, lookup joins, checks and top-k."""
