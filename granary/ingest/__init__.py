"""Warehouse ingestion of downloaded archives: audit, extract, normalise, derive dimensions, load and merge releases."""
