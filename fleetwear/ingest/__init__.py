"""Ingestion of landed files and table exports for downstream consumers."""
