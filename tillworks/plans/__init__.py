"""Batch jobs that load, build, check and publish tables."""
