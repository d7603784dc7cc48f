"""Generate valid test tables with many ties, hot keys and malformed values.

All names, addresses, external ids and malformed responses are synthetic.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support import (
    NOON,
    RUN_DATE,
    artist,
    make_chart_row,
    make_edge,
    make_request,
    make_response,
    week,
)

WORDS = [
    "the",
    "echo",
    "Écho",
    "ECHO",
    "owl",
    "owls",
    "bør",
    "straße",
    "Мир",
    "ガラス",
    "x",
    "44",
]
EDGE_CASE_NAMES = [
    "!!!",
    "",
    "  ",
    "a\tb",
    "50%_off",
    "back\\slash",
    "BadWord band",
    "écho",
    "🎸 owl",
]
DATES = [date(2026, 4, 27), *map(week, range(-1, 17))]
GENRES = ["Folk", "folk", "drum & bass", "électro", "all", "unused"]
COUNTRIES = ["Northland", "Korea, Outer", "Nowhere"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"artist":',
    "[]",
    "null",
    "{} x",
    "{}{}",
    "{}",
    '{"error":null}',
]


def generate_edge_case_tables(seed: int, size: int = 260) -> dict[str, list[dict]]:
    """Generate records for all ten tables, skewed toward artist 1, one name and one client."""
    random = Random(seed)
    ids = [1, *random.sample(range(2, 3 * size), size - 1)]
    artists = [
        artist(
            artist_id,
            _random_name(random),
            random.choice([None, f"m{artist_id}"]),
            last_error_code=random.choice([None] * 8 + [6, 16]),
        )
        for artist_id in ids
    ]
    tracked_ids = ids[: size * 4 // 5]

    def make_memberships(
        dimension: str, num_groups: int, base_rate: float
    ) -> list[dict]:
        return [
            {
                f"{dimension}_id": group_id,
                "artist_id": artist_id,
                f"rank_in_{dimension}": random.randint(1, 3),
                "fetched_at": RUN_DATE,
            }
            for group_id in range(1, num_groups)
            for artist_id in tracked_ids
            if random.random() < base_rate / group_id
        ]

    edges = {
        (source, name): make_edge(
            source, target, random.choice([0.0, 0.25, 0.5, 0.5, 1.0]), name
        )
        for _ in range(5 * size)
        for source in [random.choice([ids[1], *random.sample(ids[::2], 3)])]
        for target in [random.choice([1, 1, None, source, *random.sample(ids, 4)])]
        for name in [f"{random.choice('aA')} {target}"]
    }
    return {
        "artists": artists,
        "artist_snapshots": _random_snapshots(random, tracked_ids[:-10]),
        "weekly_charts": [
            make_chart_row(
                random.choice(ids[:40]),
                random.choice([1, 2, 250, 251, 1751]),
                rank,
                day,
            )
            for rank in (1, 2)
            for day in random.choices([RUN_DATE, week(1)], k=60)
        ],
        "artist_similarities": list(edges.values()),
        "genres": [{"genre": genre, "fetched_at": week(0)} for genre in GENRES],
        "genre_artists": make_memberships("genre", len(GENRES), 0.7),
        "countries": [
            {"country": country, "fetched_at": week(0)} for country in COUNTRIES
        ],
        "country_artists": make_memberships("country", len(COUNTRIES), 0.3),
        "api_responses": _add_duplicates(
            random, [_random_response(random, n, ids) for n in range(4 * size)]
        ),
        "web_requests": _add_duplicates(
            random, [_random_request(random, n, ids) for n in range(6 * size)]
        ),
    }


def _random_name(random: Random) -> str:
    words = " ".join(random.choices(WORDS, k=random.randint(1, 4)))
    duplicate_name = random.choice(["Various", " various", "VARIOUS  "])
    return random.choices(
        [words, duplicate_name, random.choice(EDGE_CASE_NAMES)], [6, 3, 1]
    )[0]


def _add_duplicates(random: Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + random.choices(records, k=len(records) // 10)
    return random.sample(with_duplicates, len(with_duplicates))


def _random_snapshots(random: Random, artist_ids: list[int]) -> list[dict]:
    records = []
    for artist_id in artist_ids:
        listeners = random.choice(
            [0, 8, 800, 800, 8000, 8000, 10_000, 80_000, 250_000, 10**6]
        )
        start, end = random.choice(
            [(0, 19)] * 3 + [(2, 18)] * 4 + [(0, 1), (0, 2), (9, 18), (17, 18)]
        )
        snapshot_probability = random.choice([1, 1, 0.7])
        for day in DATES[start:end]:
            if random.random() < snapshot_probability:
                playcount = listeners * random.randint(1, 3) + random.choice([0, 1, 4])
                records.append(
                    {
                        "artist_id": artist_id,
                        "snapshot_date": day,
                        "listeners": listeners,
                        "playcount": playcount,
                    }
                )
            listeners = max(
                listeners + random.choice([0, 0, 0, 1, 2, 10, -1, -50, 400]), 0
            )
    return random.sample(records, len(records))


def _random_list_entry(random: Random, ids: list[int]) -> object:
    entry = {
        "name": random.choice([_random_name(random)] * 9 + [None]),
        "mbid": random.choice(
            ["", "", "", None, f"m{random.choice(ids)}", f"new{random.randint(1, 40)}"]
        ),
        "match": random.choice(["0.5", "1", 0, 0.25, "1e-1", "high", "NaN", "", None]),
        "@attr": random.choice(
            [{"rank": "1"}, {"rank": 2}, {"rank": "007"}, {"rank": "1.5"}, {}, "x"]
        ),
    }
    return random.choice([entry] * 20 + [None, 5, "text", {}])


def _random_response(random: Random, seq: int, ids: list[int]) -> dict:
    entries = {
        "artist": [_random_list_entry(random, ids) for _ in range(random.randint(0, 5))]
    }
    artist_fields = {
        "artist_id": random.choice(
            [1, None, 3 * len(ids) + seq % 9, *random.sample(ids, 6)]
        ),
        "lookup": random.choice(["mbid", "mbid", "name", "name", "Name", None]),
    }
    playcount = random.choice(
        ["12", "0", 34, "9" * 18] * 3 + ["9" * 19, "1.0", -1, "12\n", None]
    )
    tags = random.sample([*GENRES, " Polka\t", "Seen Live", "80s", "", None], 8)
    method, body, fields = random.choices(
        [
            (
                "artist.getInfo",
                {"artist": {"stats": {"listeners": seq, "playcount": playcount}}},
                artist_fields,
            ),
            ("artist.getSimilar", {"similarartists": entries}, artist_fields),
            (
                "chart.getTopArtists",
                {"artists": entries},
                {"page": random.choice([1, 2, None])},
            ),
            (
                "tag.getTopArtists",
                {"topartists": entries},
                {"subject": random.choice([*GENRES, "polka"])},
            ),
            (
                "geo.getTopArtists",
                {"topartists": entries},
                {"subject": random.choice([*COUNTRIES, "New", None])},
            ),
            (
                "chart.getTopTags",
                {"tags": {"tag": [{"name": tag} for tag in tags]}},
                {},
            ),
        ],
        [12, 6, 2, 2, 2, 1],
    )[0]
    error_body = json.dumps({"error": random.choice([6, 6, 6, 10, 16, 29])})
    return make_response(
        seq,
        method,
        random.choices([body, error_body, random.choice(MALFORMED_BODIES)], [14, 3, 2])[
            0
        ],
        http_status=random.choice([200] * 14 + [304, 404, 429, 503, None]),
        attempt=random.choice([1, 1, 2]),
        run_date=random.choice([RUN_DATE, RUN_DATE, week(15), week(3)]),
        received_at=NOON + timedelta(minutes=30 * random.randint(-30, 30)),
        **fields,
    )


def _random_request(random: Random, request_id: int, ids: list[int]) -> dict:
    artist_id = random.choice([1, 1, 0, 10**25, 3 * len(ids), *random.sample(ids, 5)])
    return make_request(
        request_id,
        seconds=43_100 + random.randint(0, 40) * 7.5,
        route=random.choice(
            ["search", "profile", "timeseries", "similar", "compare", "leaderboards"]
            * 2
            + ["genres", "stats", "nope"]
        ),
        forwarded_for=random.choice(
            [
                "192.0.2.1",
                " 192.0.2.1\t, 192.0.2.9",
                f"c{request_id % 9}",
                "",
                " ",
                None,
            ]
        ),
        real_ip=random.choice(["192.0.2.2", "", None]),
        slug=random.choice(
            [
                f"{artist_id}-x",
                f"{artist_id}",
                f"00{artist_id}-\n",
                f"{artist_id}\n",
                f"{artist_id}x",
                "٤٢",
                None,
            ]
        ),
        q=random.choice(
            [
                _random_name(random),
                _random_name(random)[:3],
                _random_name(random).lower(),
                "\xa0ow ",
                "ecoh",
                "owzzz",
                "zz",
                "!!",
                "y" * 65,
                None,
            ]
        ),
        row_limit=random.choice(
            [None] * 6 + ["1", "003", "25", "26", "50", "51", "0", "", "2.5", "9" * 30]
        ),
        vs=random.choice(["genre", "size_band", "similar", "Genre", None]),
        slice_type=random.choice(
            ["most_listeners", "fastest_growing_pct", "biggest_listener_gain", "", None]
        ),
        slice_key=random.choice([None, "all", "<10k", "500k-1M", ""]),
        genre=random.choice([None, "FOLK", "ÉLECTRO", " folk", "unused", ""]),
    )
