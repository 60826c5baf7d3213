"""Batch jobs that connect operators to their output sinks. All jobs are safe to retry."""
