"""Audits of the message topic."""
