"""Event sources and parsers for each input format."""
