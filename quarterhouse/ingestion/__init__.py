"""Ingestion of published files into the landing zone, and ingestion monitoring."""
