"""Audience-growth analytics on Spark, built from weekly snapshots of cumulative counters."""

from groundswell.settings import Quota, Settings
from groundswell.sources.warehouse import Warehouse, open_tables

__all__ = ["Quota", "Settings", "Warehouse", "open_tables"]
