"""Session-level analysis of visitor behaviour."""
