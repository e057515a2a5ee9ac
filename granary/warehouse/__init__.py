"""The star schema used by all analyses, with its codes, named measures and subject views."""

from granary.warehouse.star import Warehouse, warehouse_query

__all__ = ["Warehouse", "warehouse_query"]
