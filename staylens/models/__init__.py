"""Models trained on the raw store. Predictive models train only on events before a cutoff."""

from datetime import UTC, datetime

# Training cutoff for the built-in queries.
DEFAULT_CUTOFF = datetime(2025, 6, 16, tzinfo=UTC)
