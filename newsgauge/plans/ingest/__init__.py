"""Ingestion of the publisher's listing pages and archives into landing folders and bronze tables."""
