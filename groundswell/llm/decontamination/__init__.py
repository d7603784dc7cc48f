"""Detect benchmark items in training text, including reworded or edited copies."""

from groundswell.llm.decontamination.leaks import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from groundswell.llm.decontamination.scoring import LeakRule, smith_waterman

__all__ = [
    "LeakRule",
    "drop_contaminated",
    "find_leaks",
    "mark_contaminated",
    "smith_waterman",
]
