"""Batch jobs that write tables. Each can be retried after a failure without creating duplicate rows."""
