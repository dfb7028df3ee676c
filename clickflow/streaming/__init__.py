"""Structured Streaming runners for the detectors, ingest and counters."""
