"""Batch jobs that move orders between pipeline stages."""
