"""Structured Streaming jobs: ingest, first sightings, windows and scoring."""
