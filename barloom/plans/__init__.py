"""Batch jobs. Each reads its input tables from a data directory and returns or writes its result."""
