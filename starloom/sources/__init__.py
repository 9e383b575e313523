"""Ingestion: selecting input files, splitting them into records and staging them in typed tables."""
