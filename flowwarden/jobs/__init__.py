"""Batch jobs that write their results to caller-supplied paths."""
