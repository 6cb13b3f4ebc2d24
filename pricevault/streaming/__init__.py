"""Structured Streaming forms of the landing, validation, vault and tick jobs."""
