"""Structured Streaming jobs: landing ingestion, anomaly detection, scoring."""
