"""Keys, slugs and trigrams derived from artist names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "[redacted]"

# ASCII transliterations for Latin letters that have no canonical decomposition.
ASCII_TRANSLITERATIONS = {
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
}

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
_CODE_POINT_BITS = 21
_WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each lowercase Latin letter with a canonical decomposition to its base letter."""
    letters = map(chr, range(0xC0, 0x2000))
    latin_letters = (
        letter
        for letter in letters
        if unicodedata.name(letter, "").startswith("LATIN SMALL")
    )
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in latin_letters
    }
    return {letter: base for letter, base in base_letters.items() if base != letter}


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_tag(name: Column | str) -> Column:
    """Normalize a tag or genre for comparison by lowercasing it and stripping whitespace."""
    return strip_whitespace(F.lower(name))


def name_key(name: str) -> Column:
    """Return the matching key for a name: lowercased and trimmed, with accents preserved."""
    return F.expr(f"lower(trim({name}))")


def fold_accents(key: str) -> Column:
    """Remove Latin accents from a `name_key` for search, leaving other scripts unchanged."""
    base_letters = _build_base_letter_map()
    folded = F.translate(
        key, "".join(base_letters) + _COMBINING_MARKS, "".join(base_letters.values())
    )
    for letter, replacement in ASCII_TRANSLITERATIONS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    is_ascii = F.expr(f"length({key}) = octet_length({key})")
    return F.when(is_ascii, F.col(key)).otherwise(folded)


def is_display_safe(name: str, blocklist: str | None) -> Column:
    """Check that no part of the name matches the blocklist regex, ignoring case."""
    return F.lit(True) if blocklist is None else ~F.col(name).rlike(f"(?iu){blocklist}")


def slug(artist_id: str, name_norm: str, is_safe: str) -> Column:
    """Build the URL slug `<id>-<words>`. The id makes it unique; blocked names are redacted."""
    words = f"btrim(regexp_replace({name_norm}, r'{_WORD_SEPARATOR}', '-'), '-')"
    suffix = f"if({is_safe}, coalesce(nullif({words}, ''), 'artist'), 'redacted')"
    return F.expr(f"concat({artist_id}, '-', {suffix})")


def trigrams(text: str) -> Column:
    """Return the distinct character trigrams of the text's lowercased words.

    A word is a run of letters and digits, padded with two leading spaces and one trailing space.
    """
    padded = (
        f"regexp_replace(concat(' ', lower({text}), ' '), r'{_WORD_SEPARATOR}', '  ')"
    )
    return F.expr(
        f"array_distinct(regexp_extract_all({padded}, '(?=(..[^ ]|.[^ ] )).', 1))"
    )


def trigram_codes(text: str) -> Column:
    """Return `trigrams` packed losslessly into bigints, which are much cheaper to compare."""

    def pack_trigram(trigram: Column) -> Column:
        code_points = (
            F.ascii(F.substring(trigram, i + 1, 1)).cast("bigint") for i in range(3)
        )
        return sum(
            F.shiftleft(code_point, _CODE_POINT_BITS * i)
            for i, code_point in enumerate(code_points)
        )

    return F.transform(trigrams(text), pack_trigram)
