"""Utilities for running jobs safely on a cluster: shared storage, metadata size limits and concurrent actions."""
