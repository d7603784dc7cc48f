"""Writing, indexing and reading web archives (WARC, ISO 28500).

An archive compressed as a single gzip stream is not splittable, so one task must read it from the
start. `normalise_archives` decompresses it once, rewrites each record as a separate gzip member,
and writes an index of their offsets. `read_records` can then read arbitrary records in parallel.
"""

from groundswell.llm.warc.normalising import normalise_archives
from groundswell.llm.warc.reading import read_index, read_records, resolve_revisits
from groundswell.llm.warc.writing import write_archives

__all__ = [
    "normalise_archives",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_archives",
]
