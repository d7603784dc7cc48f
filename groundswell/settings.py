"""Thresholds and flags that can be configured per deployment."""

import json
from dataclasses import asdict, dataclass, field
from datetime import date
from hashlib import sha256


@dataclass(frozen=True)
class Settings:
    """Parameters of the models and analyses.

    Attributes:
        blocklist: Java regular expression; names that contain a match are never displayed.
        allow_unfiltered_names: Whether to allow a build without a blocklist.
        series_start: First date of the comparable weekly time series.
        chart_page_size: Number of artists per chart page.
        min_weeks: Minimum snapshots for an artist to be included in growth comparisons.
        min_genre_artists: Minimum artists meeting `min_weeks` for a genre to get growth metrics.
        min_cohort_size: Minimum members for a cohort's statistics to be shown.
        max_neighbours: Maximum number of similar artists kept per artist.
        leaderboard_min_listeners: Minimum starting listener count to qualify for a leaderboard.
        leaderboard_size: Number of entries per leaderboard.
    """

    blocklist: str | None = field(default=None, repr=False)
    allow_unfiltered_names: bool = False
    series_start: date = date(2026, 5, 10)
    chart_page_size: int = 5
    min_weeks: int = 6
    min_genre_artists: int = 50
    min_cohort_size: int = 20
    max_neighbours: int = 20
    leaderboard_min_listeners: int = 1000
    leaderboard_size: int = 50

    def digest(self) -> str:
        """Return a hash for comparing settings across builds without exposing the blocklist."""
        values = {**asdict(self), "blocklist": self.checked_blocklist()}
        del values["allow_unfiltered_names"]
        return sha256(
            json.dumps(values, default=str, sort_keys=True).encode()
        ).hexdigest()

    def checked_blocklist(self) -> str | None:
        """Return the blocklist, or None if it is blank and unfiltered names are allowed."""
        if self.blocklist and self.blocklist.strip():
            return self.blocklist
        if self.allow_unfiltered_names:
            return None
        raise ValueError(
            "a blocklist is required unless unfiltered names are explicitly allowed"
        )


@dataclass(frozen=True)
class Quota:
    """The read API's rate limit: `max_requests` per client in any sliding `window_seconds`.

    Client IP addresses are hashed with `salt` before they are written anywhere.
    """

    salt: str = field(repr=False)
    window_seconds: int = 60
    max_requests: int = 30

    def __post_init__(self) -> None:
        if not self.salt:
            raise ValueError(
                "a salt is required, as unsalted address hashes are easily reversed"
            )
        if self.window_seconds < 1:
            raise ValueError("window_seconds must be at least 1")
