"""Warehouse storage layer: Parquet tables, the run ledger and the event log."""
