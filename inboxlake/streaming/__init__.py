"""Structured Streaming jobs: ingest, change feed, refresh trigger, hourly opens, de-duplication."""
