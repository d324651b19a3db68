"""Batch jobs: read inputs, compute, and persist whole outputs."""
