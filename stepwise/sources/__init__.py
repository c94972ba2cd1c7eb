"""Readers with declared schemas, and validation, de-duplication and
quarantine for every input table."""
