"""Schemas, table access and the bronze event-log store."""
