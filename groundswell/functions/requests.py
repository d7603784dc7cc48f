"""Parse request parameters and client addresses from read-API logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundswell.functions.names import strip_whitespace

# A positive integer, optionally followed by a dash and any text.
_SLUG_PATTERN = r"^0*([1-9][0-9]*)(?:-|\z)"


def is_valid_slug(slug: str) -> Column:
    """Check whether a requested slug is well formed; never null."""
    return F.expr(f"coalesce({slug} RLIKE r'{_SLUG_PATTERN}', false)")


def parse_slug_artist_id(slug: str) -> Column:
    """Extract the artist id from a slug; null if the slug is malformed or overflows a bigint."""
    return F.expr(
        f"try_cast(nullif(regexp_extract({slug}, r'{_SLUG_PATTERN}', 1), '') AS bigint)"
    )


def parse_result_limit(text: str, default: int, maximum: int) -> Column:
    """Parse a row limit: `default` if absent, null unless it is an integer from 1 to `maximum`."""
    parsed = rf"int(nullif(regexp_extract({text}, r'^0*([1-9][0-9]{{0,8}})\z', 1), ''))"
    return F.expr(
        f"CASE WHEN {text} IS NULL THEN {default} WHEN {parsed} <= {maximum} THEN {parsed} END"
    )


def client_address() -> Column:
    """Return the first `forwarded_for` address, falling back to `real_ip`, then 'unknown'."""
    first_hop = strip_whitespace(
        F.expr("substring_index(nullif(forwarded_for, ''), ',', 1)")
    )
    return F.coalesce(first_hop, "real_ip", F.lit("unknown"))


def client_key(address: Column | str, salt: str) -> Column:
    """Return the salted SHA-256 hash that pseudonymizes a client address in all outputs."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), address), 256)
