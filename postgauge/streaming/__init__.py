"""Incremental jobs over file arrivals, using Structured Streaming with ``foreachBatch``."""
