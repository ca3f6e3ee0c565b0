"""The jobs of the library: staging, monitoring marts, star analytics, link discovery,
incremental ingest and the refresh entry points."""
