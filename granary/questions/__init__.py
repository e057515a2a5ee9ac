"""Catalogue of 35 predefined questions, with one module per theme, and the findings derived from their answers."""
