"""Data sources: input tables, the web, the landing area, flat files and JSON documents."""
