"""Data sources and sinks: topics, lookup stores and job-managed tables."""
