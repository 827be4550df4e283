"""Idempotent batch jobs that write tables. Rerunning on the same input changes no result."""
