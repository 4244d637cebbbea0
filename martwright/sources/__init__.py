"""Readers and parsers for raw tables, CSV feeds and quote responses."""
