"""Readers for the exported telemetry tables."""

from fleetlens.sources.tables import SCHEMAS, read_any, read_table

__all__ = ["SCHEMAS", "read_any", "read_table"]
