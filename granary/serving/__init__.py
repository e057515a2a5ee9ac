"""Dashboard serving tables and pre-publication validation."""
