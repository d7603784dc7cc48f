"""Detect and collapse periodic runs of words using a grammar-compressed form of the text."""

from groundswell.llm.periodic.collapsing import collapse_runs, describe_runs
from groundswell.llm.periodic.runs import RunRule

__all__ = ["RunRule", "collapse_runs", "describe_runs"]
