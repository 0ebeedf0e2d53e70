"""User-level analytics across sessions."""
