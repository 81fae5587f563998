"""Batch jobs that write their results to storage. Each can be rerun after a failure."""
