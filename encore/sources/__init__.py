"""Readers and writers: raw JSON-lines files, strict JSON parsing, published
tables with atomic replacement, and JDBC export."""
