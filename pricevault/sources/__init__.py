"""Readers: stored tables, snapshot files, landed bronze and the price API."""
