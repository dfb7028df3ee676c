"""Readers and writers for tables, CSV exports, topics and keyed alert tables."""
