"""Analyses beyond the standard questions: cross-country relationships and profiles of every time series and crop."""
