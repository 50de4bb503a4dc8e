"""Data sources and sinks: dump files, feeds, warehouse tables and scratch storage."""
