"""Batch jobs that read from a store, apply operators and commit their results atomically."""
