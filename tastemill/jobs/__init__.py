"""Batch jobs that read from and write to storage and log their progress."""
