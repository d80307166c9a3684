"""Small test tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemesh.sources.tables import SCHEMAS, arrow_schema

START = datetime(2024, 1, 1, tzinfo=UTC)
FEED_START = datetime(2025, 1, 1, tzinfo=UTC)
MAX_ID = 2**63 - 1
RATING_VALUES = [half / 2 for half in range(1, 11)]
HIT, CRITIC = 7, 900

BAD_RATING_LINES = [
    None,
    "",
    " \t",
    "7",
    "7,8",
    "7,8,",
    ",8,4.0",
    "7.0,8,4.0",
    "7,1e2,4.0",
    "7;8;4.0",
    "7,8,NaN",
    "7,8,-Infinity",
    "7,8,1e999",
    "7,8,4d",
    "7,8,0x1p2",
    "7,8,4_0",
    "7,8,.",
    '"7",8,4.0',
    "٧,8,4.0",
    "7,8, 4.0",
    f"{MAX_ID + 1},8,4.0",
]
BAD_MOVIE_LINES = [
    None,
    "",
    "12",
    "m12,Bad Id",
    ",No Id",
    '12,"Never Closed,Drama',
    '12,"Closed" Early,Drama',
    '12,"Ends In Two""',
    f"{MAX_ID + 1},Too Large",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet file with the schema of the named table."""
    schema = arrow_schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all ten tables, each with its rows in random order."""
    rng = random.Random(seed)
    ratings = _cells(rng)
    rating_log = _make_rating_log(rng, ratings)
    changes = _changes(rng, ratings)
    tables = {
        "ratings": rating_log,
        "panel_ratings": [row[:4] for row in rating_log],
        "movies": _make_catalogue(),
        "rating_changes": changes,
        "score_requests": _make_requests(rng, changes),
        "user_vectors": _make_vectors(rng, [-5, *range(1, 45), 50, 51, CRITIC, 7_000]),
        "movie_vectors": _make_vectors(rng, [-2, *range(1, 58), 8_000, MAX_ID]),
        "rating_lines": _make_rating_lines(ratings),
        "movie_lines": _make_movie_lines(),
        "matrix_lines": _make_matrix_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _cells(rng: random.Random) -> list[tuple]:
    """Generate (user, movie, rating) rows.

    Covers two overlapping user clusters, users with identical histories, constant and negative
    raters, one high-activity user, and many low-activity users.
    """
    movie_pools = [-2, *range(1, 31)], [HIT, *range(25, 55), MAX_ID]
    histories = {
        user: {
            movie: rng.choice(RATING_VALUES)
            for movie in rng.sample(movie_pools[user % 2], rng.randint(9, 31))
        }
        for user in [-5, *range(1, 41), MAX_ID]
    }
    histories |= {user: dict(histories[2]) for user in (41, 42)}
    for user, constant in enumerate([0.0, 4.0, -1.0], 50):
        histories[user] = dict.fromkeys(movie_pools[0], constant)
    histories[CRITIC] = {
        movie: rng.choice([*RATING_VALUES, 0.49, 3.7, 7.0]) for movie in range(1, 160)
    }
    histories |= {
        user: {HIT: rng.choice(RATING_VALUES), user % 60: 3.0}
        for user in range(100, 220)
    }
    return [
        (user, *entry)
        for user, history in histories.items()
        for entry in history.items()
    ]


def _make_rating_log(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    delays = [timedelta(hours=1)] * 12 + [week, week + epsilon, 9 * week, -5 * week]
    rows = []
    for user, movie, rating in ratings:
        event_time = START + timedelta(hours=rng.randrange(250 * 24))
        rows.append((user, movie, rating, event_time, event_time + rng.choice(delays)))
    for user, movie, rating, event_time, received_at in rng.sample(rows, 60):
        rows += rng.sample(
            [
                (user, movie, rating, event_time, received_at),
                (user, movie, rating, event_time, received_at + timedelta(days=3)),
                (user, movie, rating - 0.5, event_time, received_at),
                (user, movie, 5.0, event_time - 20 * week, received_at),
                (user, movie, 5.0, None, received_at),
                (
                    user,
                    movie,
                    rng.choice([None, math.nan, math.inf]),
                    event_time + week,
                    received_at,
                ),
                (None, movie, rating, event_time, received_at),
                (user, None, rating, event_time, received_at),
            ],
            2,
        )
    return [
        *rows,
        (300, 1, 2.5, None, START),
        (301, 1, math.nan, START, START),
        *[rows[0]] * 300,
    ]


def _make_catalogue() -> list[tuple]:
    titles = {movie: f"Film {movie} (1999)" for movie in [*range(1, 48), 8_000]}
    edge_cases = [
        None,
        "",
        "  ",
        ' A "Quoted", Title ',
        "Back\\slash",
        "Tab\tand\nbreak",
        "夜の港 🎬",
    ]
    entries = [*titles.items(), *enumerate(edge_cases * 3, 1)]
    return [(3 * i, movie, title, "Drama") for i, (movie, title) in enumerate(entries)]


def _changes(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    pairs = [row[:2] for row in rng.sample([r for r in ratings if r[0] % 4 == 0], 40)]
    pairs += [(6_000, HIT), (4, 6_000), (None, HIT), (4, None)]
    rows = []
    for change_id in range(120):
        is_delete = rng.random() < 0.3
        rating = None if is_delete else rng.choice([*RATING_VALUES, None, math.nan])
        changed_at = FEED_START + timedelta(hours=12 * rng.randrange(30))
        rows.append((change_id, *rng.choice(pairs), rating, is_delete, changed_at))
    rows += [(500, 300, 1, None, True, FEED_START), (501, 8, 8, 1.5, False, START)]
    return rows + rng.sample(rows, 15)


def _make_requests(rng: random.Random, changes: list[tuple]) -> list[tuple]:
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    lead_times = [
        timedelta(0),
        epsilon,
        -epsilon,
        week,
        week + epsilon,
        timedelta(hours=30, milliseconds=700),
    ]
    rows = [
        (request_id, user, movie, changed_at - rng.choice(lead_times))
        for request_id, (_, user, movie, *_, changed_at) in enumerate(changes)
    ]
    rows += [
        (1_000 + n, rng.randrange(55), rng.randrange(60), FEED_START) for n in range(40)
    ]
    return rows + rng.sample(rows, 20)


def _make_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.gauss(0, 0.3 + i % 3) for _ in range(15)] for i in range(len(ids))]
    valid = vectors[0]
    malformed = [
        None,
        [],
        valid[:14],
        [*valid, 1.0],
        [math.nan, *valid[1:]],
        [*valid[1:], None],
    ]
    vectors[10:19] = [*malformed, [math.inf] * 15, [0.0] * 15, valid]
    return list(zip(ids, vectors))


def _make_rating_lines(ratings: list[tuple]) -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    lines = [f"{user},{movie},{rating},1700000000" for user, movie, rating in ratings]
    valid_edge_cases = [
        " +2 ,\t007, 45e-1 ",
        "4,3,.5,,junk",
        "4,4,4.",
        f"{-MAX_ID - 1},1,-0",
        '5,5,1,"',
    ]
    lines = [
        header,
        *valid_edge_cases,
        *lines,
        *BAD_RATING_LINES,
        header,
        lines[0],
        "2,7,0.5",
    ]
    return [(2 * i + 5, line) for i, line in enumerate(lines)]


def _make_movie_lines() -> list[tuple]:
    header = "movieId,title,genres"
    titles = ['"Harbour, The"', '"Say ""Hi"", Again",X', "", '""']
    titles += [' "Spaced, Out"', 'In"side', "a\\,b"]
    lines = [f"{movie},Film {movie},Drama" for movie in range(1, 50)]
    lines += [f" +{movie} ,{title}" for movie, title in enumerate(titles * 3, 1)]
    return list(enumerate([header, *lines, *BAD_MOVIE_LINES, header], 1))


def _make_matrix_lines(rng: random.Random) -> list[tuple]:
    values = [0] * 20 + RATING_VALUES + [0.49, -1]
    rows = [[str(rng.choice(values)) for _ in range(23)] + ["0"] for _ in range(30)]
    lines = [
        ",".join(row)
        for row in [*rows, rows[0], ["0"] * 24, rows[1][:5], rows[2] + ["1"]]
    ]
    lines += [
        ", ".join(rows[3]),
        ",".join(f"{float(cell):e}" for cell in rows[4]),
        None,
        "",
        " ",
    ]
    lines += [
        ",".join([bad, *rows[5][1:]])
        for bad in ("", "x", "NaN", "1e999", "1d", "1e", "- 1")
    ]
    rng.shuffle(lines)
    return [(97 * i, line) for i, line in enumerate(lines)]
