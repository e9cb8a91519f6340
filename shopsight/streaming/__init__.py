"""Incremental and streaming variants of the batch jobs."""
