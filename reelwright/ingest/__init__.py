"""Ingestion: fetch the requested ids, then land, validate and parse their records."""
