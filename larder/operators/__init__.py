"""Reusable DataFrame operators: keyed merges, SCD2, surrogate keys, cursors and checks."""
