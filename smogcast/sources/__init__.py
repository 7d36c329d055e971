"""Readers and writers for input tables, feed payloads, CSV files, feature tables and models."""
