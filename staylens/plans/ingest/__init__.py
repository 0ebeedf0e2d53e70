"""Loading, converting and publishing recorded event files."""
