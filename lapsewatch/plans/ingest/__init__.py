"""Ingestion jobs for raw CSV exports: the typed load and the full refresh."""
