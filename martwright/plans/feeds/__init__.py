"""Ingestion and validation of CSV files in the landing zone."""
