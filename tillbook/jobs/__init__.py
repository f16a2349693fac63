"""Batch jobs that read and write files and are safe to rerun after a failure."""
