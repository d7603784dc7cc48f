"""Align the output of two tokenizers on the same texts, using merge-path partitioning."""

from groundswell.llm.alignment.aligning import (
    align_tokens,
    store_alignments,
    unpack_alignments,
)
from groundswell.llm.alignment.links import count_links, describe_alignments
from groundswell.llm.alignment.tokenizing import TokenizerPair

__all__ = [
    "TokenizerPair",
    "align_tokens",
    "count_links",
    "describe_alignments",
    "store_alignments",
    "unpack_alignments",
]
