"""Batch jobs that write to the lake. All are safe to rerun, including after a failure."""
