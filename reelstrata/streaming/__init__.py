"""Structured Streaming jobs over the live feeds of rating updates and catalogue changes."""
