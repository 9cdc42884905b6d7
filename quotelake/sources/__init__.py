"""Schemas, readers and writers for the data lake."""
