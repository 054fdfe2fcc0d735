"""Output storage: named tables, CSV exports and scratch space."""

from salesmart.storage.warehouse import SchemaChangeError, Warehouse

__all__ = ["SchemaChangeError", "Warehouse"]
