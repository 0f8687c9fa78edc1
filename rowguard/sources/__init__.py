"""Readers and writers for rule sheets, raw files and stored policy tables."""
