"""Batch jobs: each one reads its inputs, composes operators and writes its outputs."""
