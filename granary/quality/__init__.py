"""Data quality for a loaded warehouse: the build's quality gate, row-level violations and structural invariants."""
