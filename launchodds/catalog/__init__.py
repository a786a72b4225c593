"""Catalogue ingestion, labelling, auditing and updates."""
