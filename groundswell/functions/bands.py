"""Artist size bands. An artist's band is fixed by its first snapshot, regardless of growth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band label -> inclusive lower bound on listener count, in ascending order.
SIZE_BANDS = {
    "<10k": 0,
    "10k-50k": 10_000,
    "50k-100k": 50_000,
    "100k-250k": 100_000,
    "250k-500k": 250_000,
    "500k-1M": 500_000,
    "1M+": 1_000_000,
}

# Artists in this band (250,000 listeners) or above are classified as large.
FIRST_LARGE_BAND = 5


def size_band_columns(listeners: str) -> dict[str, Column]:
    """Return `size_band` (the label) and `size_band_sort` (1 to 7), for use with `withColumns`."""
    lower_bounds = list(SIZE_BANDS.values())[1:]
    band_number = " + ".join(
        ["1", *(f"int({listeners} >= {bound})" for bound in lower_bounds)]
    )
    labels = ", ".join(f"'{label}'" for label in SIZE_BANDS)
    return {
        "size_band": F.expr(f"elt({band_number}, {labels})"),
        "size_band_sort": F.expr(band_number),
    }
