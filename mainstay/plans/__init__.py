"""Idempotent jobs that chain operators and models and write their results."""
