"""Structured Streaming jobs: continuous ingest, latest values and active alarms."""
