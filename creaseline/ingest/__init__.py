"""Ingestion of raw files and HTTP responses into typed silver tables."""
