"""Reusable DataFrame operators: distinct events, latest versions, status runs, upserts, key joins."""
