"""Batch jobs that read and update a lake. Each job is safe to rerun after an interruption."""
