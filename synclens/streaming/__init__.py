"""Structured Streaming jobs over landed files: star loading, star growth and daily route
reliability, each resumable from its checkpoint."""
