"""Readers, schemas and writers of feeds and published tables."""
