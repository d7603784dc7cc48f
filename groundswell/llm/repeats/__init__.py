"""Corpus-wide exact substring deduplication using longest-previous-factor arrays."""

from groundswell.llm.repeats.removal import RepeatRule, remove_repeats

__all__ = ["RepeatRule", "remove_repeats"]
