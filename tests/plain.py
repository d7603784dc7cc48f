"""Row-by-row Python reference implementations that are slow but easy to verify."""

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

from groundswell.operators.responses import LIST_FIELDS, NON_GENRE_TAGS


def round_half_up(value: Fraction, places: int) -> float:
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(scaled if value >= 0 else -scaled, 10**places))


def name_key(name: str | None) -> str:
    return (name or "").strip(" ").lower()


def trigrams(text: str) -> set[str]:
    chars = (
        c if c.isalpha() or unicodedata.category(c) == "Nd" else " "
        for c in text.lower()
    )
    padded = [f"  {word} " for word in "".join(chars).split()]
    return {
        word[start : start + 3] for word in padded for start in range(len(word) - 2)
    }


def score(left: set[str], right: set[str]) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def build_adjacency(edges: list[dict]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for edge in edges:
        source = edge["artist_id"]
        target = edge["similar_artist_id"]
        if target not in (None, source):
            adjacency[source].add(target)
            adjacency[target].add(source)
    return adjacency


def components(nodes, adjacency) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            members, frontier = {node}, {node}
            while (
                frontier := {
                    other for member in frontier for other in adjacency[member]
                }
                - members
            ):
                members |= frontier
            component_by_node |= dict.fromkeys(members, members)
    return component_by_node


def propagate_labels(seeds: dict, adjacency, select_label) -> dict:
    """Propagate labels from `seeds` and return (label, step, votes) for each reachable node."""
    visited = {node: (label, 0, None) for node, label in seeds.items()}
    for step in range(1, len(adjacency) + 1):
        votes = {
            node: Counter(
                visited[neighbour][0]
                for neighbour in neighbours
                if neighbour in visited
            )
            for node, neighbours in adjacency.items()
            if node not in visited and neighbours & visited.keys()
        }
        if not votes:
            break
        visited |= {
            node: (select_label(counts), step, counts[select_label(counts)])
            for node, counts in votes.items()
        }
    return visited


def _parse_body(response: dict) -> dict | None:
    if response.get("http_status") is None or response["http_status"] >= 400:
        return None
    try:
        body = json.loads(response["body"])
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, dict) else None


def _is_ok(response: dict) -> bool:
    return (
        _parse_body(response) is not None and _parse_body(response).get("error") is None
    )


def get_nested(value, *path):
    for field in path:
        value = value.get(field) if isinstance(value, dict) else None
    return value


def _parse_int(value, max_digits: int) -> int | None:
    return int(value) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", str(value)) else None


def _parse_finite_float(value) -> float | None:
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


class SequentialLoader:
    """Run the five loads one entry at a time. New artists are keyed by name instead of ID."""

    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.artists = {row["id"]: dict(row) for row in tables["artists"]}
        by_seq = {row["seq"]: row for row in tables["api_responses"]}
        self.responses = [
            row
            for _, row in sorted(by_seq.items())
            if row.get("artist_id")
            in (
                None,
                *self.artists,
            )
        ]
        self.by_name = {
            name_key(self.artists[i]["name"]): i for i in sorted(self.artists)[::-1]
        }
        self.lists = {
            dimension: {row[dimension]: row["id"] for row in tables[table]}
            for dimension, table in (("genre", "genres"), ("country", "countries"))
        }
        key_columns = {
            "weekly_charts": ("page", "rank", "snapshot_date"),
            "artist_snapshots": ("snapshot_date",),
            "genre_artists": ("genre_id",),
            "country_artists": ("country_id",),
            "artist_similarities": ("similar_name",),
        }
        self.keys = {
            table: {(row["artist_id"], *map(row.get, columns)) for row in tables[table]}
            for table, columns in key_columns.items()
        }
        self.added = Counter()

    def _add(self, table: str, *key) -> None:
        self.added[table] += key not in self.keys[table]
        self.keys[table].add(key)

    def _tracked(self) -> set:
        return {
            k[0]
            for table, keys in self.keys.items()
            if "similar" not in table
            for k in keys
        }

    def _of(self, method: str) -> list[dict]:
        return [row for row in self.responses if row["method"] == method]

    def _resolve(self, responses, is_valid=lambda entry: True):
        existing_mbids = {
            row["mbid"]: name_key(row["name"]) for row in self.artists.values()
        }
        name_key_by_mbid = dict(existing_mbids)
        for row in filter(_is_ok, responses):
            entries = (
                get_nested(_parse_body(row), LIST_FIELDS[row["method"]], "artist") or []
            )
            for position, entry in enumerate(entries, 1):
                key = name_key(get_nested(entry, "name"))
                mbid = get_nested(entry, "mbid")
                if (
                    not key
                    or not is_valid(entry)
                    or (mbid and name_key_by_mbid.setdefault(mbid, key) != key)
                ):
                    continue
                if key not in self.by_name:
                    self.by_name[key] = key
                    self.artists[key] = {"name": entry["name"], "mbid": None}
                    self.added["artists"] += 1
                artist = self.artists[self.by_name[key]]
                if artist["mbid"] is None and mbid and mbid not in existing_mbids:
                    artist["mbid"] = mbid
                yield row, position, entry, self.by_name[key]

    def load_charts(self) -> None:
        pages = [
            row for row in self._of("chart.getTopArtists") if row["page"] is not None
        ]
        for row, position, _, artist in self._resolve(pages):
            self._add("weekly_charts", artist, row["page"], position, row["run_date"])

    def load_snapshots(self, snapshot_date) -> None:
        tracked = self._tracked()
        for row in self._of("artist.getInfo"):
            artist = row["artist_id"]
            is_loaded = (artist, snapshot_date) in self.keys["artist_snapshots"]
            if row["run_date"] != snapshot_date or artist not in tracked or is_loaded:
                continue
            if self.artists[artist]["last_error_code"] == 6:
                continue
            stats = get_nested(_parse_body(row), "artist", "stats")
            counts = [
                _parse_int(get_nested(stats, name), 18)
                for name in ("listeners", "playcount")
            ]
            if _is_ok(row) and None not in counts:
                self._add("artist_snapshots", artist, snapshot_date)
            elif get_nested(_parse_body(row), "error") == 6 and row["lookup"] == "name":
                self.artists[artist]["last_error_code"] = 6

    def load_genres(self) -> None:
        genres_by_date = {}
        for row in filter(_is_ok, self._of("chart.getTopTags")):
            tags = (
                get_nested(tag, "name") or ""
                for tag in get_nested(_parse_body(row), "tags", "tag") or []
            )
            genres = dict.fromkeys(tag.lower().strip() for tag in tags)
            valid_genres = [
                genre for genre in genres if genre not in ("", *NON_GENRE_TAGS)
            ]
            genres_by_date.setdefault(row["run_date"], valid_genres[:100])
        responses = self._of("tag.getTopArtists")
        matched = [
            row
            for row in responses
            if row["subject"] in genres_by_date.get(row["run_date"], ())
        ]
        self._load_ranked(
            "genre", "genres", set().union(*genres_by_date.values()), matched
        )

    def load_countries(self) -> None:
        responses = [
            row for row in self._of("geo.getTopArtists") if row["subject"] is not None
        ]
        self._load_ranked(
            "country", "countries", {row["subject"] for row in responses}, responses
        )

    def _load_ranked(
        self, dimension: str, table: str, subjects: set, responses: list[dict]
    ) -> None:
        self.added[table] += len(subjects - set(self.lists[dimension]))
        ranked = self._resolve(
            responses,
            lambda e: _parse_int(get_nested(e, "@attr", "rank"), 9) is not None,
        )
        for row, _, _, artist in ranked:
            self._add(
                f"{dimension}_artists",
                artist,
                self.lists[dimension].get(row["subject"], row["subject"]),
            )

    def load_similar(self) -> None:
        pending = self._tracked() - {key[0] for key in self.keys["artist_similarities"]}
        latest_responses = defaultdict(dict)
        for row in self._of("artist.getSimilar"):
            if row["artist_id"] in pending:
                latest_responses[row["artist_id"], row["run_date"]][row["lookup"]] = row
        selected = []
        for by_lookup in latest_responses.values():
            use_fallback = (
                "mbid" not in by_lookup
                or get_nested(_parse_body(by_lookup["mbid"]), "error") == 6
            )
            selected.append(
                by_lookup.get("name") if use_fallback else by_lookup["mbid"]
            )
        sorted_responses = sorted(filter(None, selected), key=lambda row: row["seq"])
        for row, _, entry, _ in self._resolve(
            sorted_responses, lambda e: _parse_finite_float(e.get("match")) is not None
        ):
            self._add("artist_similarities", row["artist_id"], entry["name"])
