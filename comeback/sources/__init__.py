"""Schemas, file readers and table storage."""
