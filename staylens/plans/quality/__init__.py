"""Data cleaning and quality checks for the raw store."""
