"""Tests for the granary library."""
