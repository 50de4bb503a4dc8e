"""Data quality checks that report issues without removing any data."""
