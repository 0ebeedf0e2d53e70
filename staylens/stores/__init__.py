"""Idempotent sinks that write each batch ID exactly once, regardless of retries."""
