"""Labelling functions (voters): lexicons and regex patterns that cast noisy toxicity votes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundswell.llm.toxicity.terms import (
    MIN_SUPPORT,
    STEM_LENGTHS,
    SparseEntries,
    bucket_of,
    count_terms,
)

# Cost of a false positive, relative to the gain from a true positive, when mining lexicons.
_FALSE_POSITIVE_COST = 2


@dataclass(frozen=True)
class Voters:
    """Named `lexicons` (lower-case words, stems or their hash buckets) and RE2 `patterns`."""

    lexicons: Mapping[str, Sequence[str | int]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        for term in self.terms:
            if str(term).endswith("*") and len(term) - 1 not in STEM_LENGTHS:
                raise ValueError(
                    f"{term!r}: a stem's length must be one of {STEM_LENGTHS}"
                )

    @property
    def names(self) -> list[str]:
        """The voter names, in the order of their bits in the vote bitmask."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> set[str | int]:
        """The distinct terms of all lexicons."""
        return {term for lexicon in self.lexicons.values() for term in lexicon}

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, with bit `n` set if voter `n` matches it."""
        mask_by_bucket = dict.fromkeys(map(bucket_of, self.terms), 0)
        for bit, lexicon in enumerate(self.lexicons.values()):
            for term in lexicon:
                mask_by_bucket[bucket_of(term)] |= 1 << bit
        _, term_counts = count_terms(texts, list(mask_by_bucket))
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes,
            term_counts.rows,
            np.fromiter(mask_by_bucket.values(), np.int64)[term_counts.columns],
        )
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[find_matching_rows(texts, pattern)] |= 1 << bit
        return votes


def find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of the texts that contain a match for `pattern`."""
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def mine_lexicons(
    buckets: Sequence[int], matrix: SparseEntries, labels: np.ndarray, num_lexicons: int
) -> dict[str, list[int]]:
    """Build up to `num_lexicons` disjoint lexicons by greedy set cover of the toxic examples.

    In round-robin order, each lexicon takes the term with its highest marginal gain. Counting only
    newly covered examples excludes words that merely occur in a heavily duplicated toxic text.
    """
    entry_labels = labels[matrix.rows]
    cost = _FALSE_POSITIVE_COST * np.bincount(
        matrix.columns, 1 - entry_labels, len(buckets)
    ).astype(float)
    uncovered_by_lexicon = {
        f"mined_{index}": labels.copy()
        for index in range(num_lexicons if buckets else 0)
    }
    lexicons: dict[str, list[int]] = {}
    while uncovered_by_lexicon:
        for name, uncovered in list(uncovered_by_lexicon.items()):
            gain = (
                np.bincount(matrix.columns, uncovered[matrix.rows], len(buckets)) - cost
            )
            best_column = gain.argmax()
            if gain[best_column] <= MIN_SUPPORT:
                del uncovered_by_lexicon[name]
                continue
            lexicons.setdefault(name, []).append(buckets[best_column])
            uncovered[matrix.rows[matrix.columns == best_column]] = 0
            cost[best_column] = np.inf
    return lexicons


# Common abusive words, grouped by category and language.
_DEFAULT_LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool halfwit idiot* imbecil* moron* stupid",
    "name_calling": "clown coward creep freak jerk liar loser losers lowlife weirdo",
    "dehumanising": "filth garbage parasite parasites scum scumbag subhuman trash vermin",
    "contempt": "despicable disgusting hideous pathetic repulsive ugly vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit cunt* fuck* prick shit* slut whore*",
    "german": "abschaum arschloch depp drecksau dummkopf schlampe trottel wichser",
    "french": "abruti connard connasse crétin enculé imbécile ordure salaud salope",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo puta",
}

# Common abusive phrases in English.
_DEFAULT_PATTERNS = {
    "addressed_insult": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:\w+ )?"
    r"(?:dumb|fool|idiot|loser|moron|pathetic|scum|stupid|trash|useless|worthless)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) "
    r"(?:beat|destroy|hurt|kill|shoot|stab) you\b",
    "dismissal": r"(?i)\b(?:drop dead|go to hell|kill yourself|nobody likes you|shut up)\b",
    "hatred": r"(?i)\b(?:(?:i|we) (?:despise|hate) (?:all|them|you)|deserves? to die)\b",
    "masked_profanity": r"(?i)\b(?:a[$*]{2}hole|b[!1*]tch|f[*#@]+c?k|sh[!1*]t)",
}

STOCK_VOTERS = Voters(
    {name: words.split() for name, words in _DEFAULT_LEXICONS.items()},
    _DEFAULT_PATTERNS,
)
