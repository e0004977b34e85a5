"""Batch jobs that read files, maintain persisted tables and print or log their results."""
