"""Batch jobs that read from and write to folders and are safe to retry after a failure."""
