"""Tick feed maintenance: loading, auditing, merging and monitoring."""
