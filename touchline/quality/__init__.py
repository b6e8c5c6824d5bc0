"""Data quality checks that detect, count and quarantine invalid data."""
