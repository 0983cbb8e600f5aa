"""Continuous and incremental loaders.

Daily log files land in a folder, one sub-folder per file
(``log_file=<name>/``). Structured Streaming picks them up one file per
micro-batch in arrival order, and a checkpoint folder records progress, so a
stopped stream resumes where it left off without losing or repeating rows.
The batch-incremental loaders in :mod:`encore.streaming.incremental` give the
same guarantee with explicit per-file commit markers.
"""
