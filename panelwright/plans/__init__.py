"""Batch jobs that read their inputs, chain operators and commit their outputs to a directory."""
