"""Reusable DataFrame operators: staging rules, catalogue matching, global and
per-group ordering, deduplication, sessionisation, graph ranking and data
quality checks."""
