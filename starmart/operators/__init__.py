"""Reusable DataFrame operators: joins, keys, renames, top-k, upserts, checks."""
