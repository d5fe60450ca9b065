"""Readers and writers: declared-schema tables, CSV, codebooks and SAS batches."""
