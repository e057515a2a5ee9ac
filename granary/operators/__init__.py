"""Generic operators for entity-by-period panel data. They are domain-agnostic and take columns as arguments."""
