"""Small input tables covering the edge cases that the schemas allow.

All values, including the malformed lines and vector strings, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.tables import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
GUEST, BLOCKBUSTER = 1, 7
MOVIE_IDS = [-(2**63), -3, *range(0, 140), 2**32 + 5, 2**53 + 1, 2**53 + 2, 2**63 - 1]
USER_IDS = [-(2**63), -9, *range(0, 60), 2**32 + 5, 2**53 + 1, 2**63 - 1]
WORDS = [
    "the",
    "the",
    "the",
    "of",
    "Winter",
    "harbor",
    "MATRIX",
    "garden",
    "2",
    "Été",
    "東京",
]
TITLES = [
    None,
    "",
    "   ",
    "007",
    "Tight(1999)",
    "(2013) Lead",
    "  (2014)",
    "Series (2007-2010)",
    "Twice (1984) (2015)",
    "Cut (2016) Matrix",
    "Submatrix (2012)",
    'A "B", The \\ (2018)',
    "Two\nLines\r\nMore (2017)",
    " Padded\u00a0 (0000) ",
    "Digits (١٩٩٩)",
    "e\u0301te\u0301 (9999)",
    " ".join(WORDS * 150) + " (2012)",
]
GENRES = [
    None,
    "",
    "(none)",
    "CHILDREN",
    " Children|Drama",
    "Drama|Drama|",
    "Children|Sci-Fi",
]
LINES = [
    "userId,movieId,rating,timestamp",
    '"userId","movieId","rating","timestamp"',
    "",
    " ",
    ",,,",
    "1,2,3.5",
    "1,2,3.5,100,app",
    '1,2,"3,5",100',
    " 1,2,3.5,100",
    "1,2,3.5,100\n",
    "1,2,3.5,100\r",
    '"1,2,3.5,100',
    '"",2,3.5,100',
    "-1,2,3.5,100",
    "1,٢,3.5,100",
    "1,1234567890123456789,3.5,100",
    "1,2,NaN,100",
    "1,2,3.,100",
    "1,2,3.5,1548320581000",
    '"001","2","04.50","99999999999"',
    "999999999999999999,2,3,0",
]
# The first timestamp falls in a daylight saving time gap in America/New_York.
TIMES = [
    datetime(2018, 3, 11, 2, 30),
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    None,
]
EPOCH_SECONDS = [
    None,
    -1,
    0,
    1451606399,
    1451606400,
    1454284800,
    253402300799,
    253402300800,
    2**63 - 1,
]
REQUEST_SIZES = [None, None, -1, 0, 1, 3, 5, 1500, 2**31 - 1]


def write_edge_case_tables(output_dir, keep=None):
    """Write the tables to ``output_dir`` and return its path; ``keep`` limits the rows per table."""
    rng = random.Random(5)
    for name, schema in INPUT_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [
            dict(zip(arrow_schema.names, row)) for row in TABLE_GENERATORS[name](rng)
        ][:keep]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_vector(rng):
    valid = [rng.gauss(0.3, 0.5) for _ in range(20)]
    base = [0.25 * (i % 3) for i in range(20)]
    invalid = [
        None,
        [],
        valid[:19],
        [*valid, 1.0],
        *([*valid[1:], x] for x in (NAN, -INF, None)),
    ]
    tied = [base, base, base, [2 * x for x in base], [-x for x in base], [0.0] * 20]
    near_duplicate = [x + rng.gauss(0, 0.06) for x in base]
    return rng.choices(
        [valid, rng.choice(tied), near_duplicate, rng.choice(invalid)], [4, 3, 2, 1]
    )[0]


def _random_user_id(rng):
    return rng.choices([GUEST, rng.choice(USER_IDS), 777, None], [8, 14, 1, 1])[0]


def _random_movie_id(rng):
    return rng.choices(
        [BLOCKBUSTER, rng.choice(MOVIE_IDS), 888, 999, None], [8, 14, 1, 1, 1]
    )[0]


def _random_words(rng):
    return " ".join(
        rng.choices([*WORDS, f"rare{rng.randrange(30)}"], k=rng.randint(1, 4))
    )


def _random_title(rng):
    typical_title = f"{_random_words(rng)} ({rng.randint(2005, 2018)})"
    return rng.choices(
        [typical_title, "The Winter (2012)", rng.choice(TITLES)], [6, 3, 1]
    )[0]


def _generate_ratings(rng):
    for _ in range(1200):
        rating = rng.choice(
            [None, NAN, INF, -1.0] if rng.random() < 0.1 else [1.0, 3.5, 4.0, 5.0]
        )
        typical_ts = rng.randrange(1_440_000_000, 1_550_000_000)
        row = (
            _random_user_id(rng),
            _random_movie_id(rng),
            rating,
            rng.choice([typical_ts] * 30 + EPOCH_SECONDS),
        )
        yield from [row] * rng.choice([1, 1, 1, 3])


def _generate_rating_lines(rng):
    def random_valid_line():
        user_id = rng.choice([GUEST, 5, 900, 901])
        movie_id = rng.choice([BLOCKBUSTER, *range(30)])
        return f"{user_id},{movie_id},{rng.choice(['2', '4.5'])},{rng.choice([5, 1548320581])}"

    lines = [("only-header.csv", LINES[0]), ("only-empty.csv", ",,,")]
    lines += [("mixed.csv", line) for line in LINES * 2]
    lines += [
        (rng.choice(["a b.csv", "big.csv", "big.csv"]), random_valid_line())
        for _ in range(90)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_movies(rng):
    titles = TITLES + [_random_title(rng) for _ in MOVIE_IDS]
    return [
        (movie_id, title, rng.choice(GENRES))
        for movie_id, title in zip(MOVIE_IDS, titles)
    ]


def _generate_links(rng):
    linked_ids = [
        888,
        *(movie_id for movie_id in MOVIE_IDS if movie_id not in (30, 31)),
    ]
    return [
        (movie_id, "0012", rng.choice([None, 3, 3, rng.randrange(8)]))
        for movie_id in linked_ids
    ]


def _generate_posters(rng):
    return [(0, None), (1, ""), (2, "/a.jpg"), (3, "/b.jpg"), (99, "/unused.jpg")]


def _generate_movie_changes(rng):
    for change_id in rng.sample(range(80), 80):
        changed_at = datetime(2019, 1, 1) + timedelta(days=rng.randrange(3))
        row = (
            change_id,
            _random_movie_id(rng),
            _random_title(rng),
            rng.choice(GENRES),
            rng.choice([None, 4]),
            changed_at,
        )
        yield from [row] * rng.choice([1, 1, 2])


def _generate_models(rng, ids):
    for entity_id in rng.sample(ids, len(ids) - 4):
        version_info = {"version_id": rng.choice([None, "", "old", 'a,"b"\n'])}
        model = {
            "factor": _random_vector(rng),
            **version_info,
            "trained_at": rng.choice(TIMES),
        }
        yield entity_id, None if rng.random() < 0.03 else model


def _generate_factor_exports(rng):
    timestamps = [
        "2019-03-10 02:30:00",
        "2019-02-30 00:00:00",
        "2019-01-06 24:00:00",
        "2019-1-6",
        None,
    ]
    for export_id in rng.sample(range(260), 260):
        text = " ".join(
            f"{19 - i}|{x}" for i, x in enumerate(_random_vector(rng) or [])
        )
        tail = text.partition(" ")[2]
        edge_cases = [
            None,
            f"{text}\n",
            f" {text}",
            f"0|1e39 {tail}",
            f"0|-1E-50 {tail}",
            f"0|.5 {tail}",
        ]
        user_id = _random_user_id(rng)
        movie_id = _random_movie_id(rng)
        ids = rng.choice([(movie_id, None), (None, user_id), (movie_id, user_id)])
        text = rng.choice([text] * 20 + edge_cases)
        row = export_id, *ids, text, rng.choice([None, "new"]), rng.choice(timestamps)
        yield from [row] * rng.choice([1, 1, 2])


def _generate_rec_requests(rng):
    def choose_or_none(*values):
        return rng.choice(values) if rng.random() < 0.3 else None

    request_types = ["user_recs", "similar_movies", "vector"] * 4 + [
        "similar_users",
        "USER_RECS",
        None,
    ]
    for request_id in range(220):
        yield (
            request_id,
            rng.choice(request_types),
            _random_movie_id(rng),
            _random_user_id(rng),
            _random_vector(rng),
            rng.choice([None, True, False]),
            choose_or_none("children", "drama", "drama", "Drama", "", " children"),
            choose_or_none("The", "winter", "ÉTÉ", "the winter", "", "rare3"),
            choose_or_none("the", "Matrix", "winter", "", "absent"),
            choose_or_none(1970, 2012, 2015),
            choose_or_none(1970, 2012, 2018),
            rng.choice(REQUEST_SIZES),
            rng.choice(REQUEST_SIZES),
            datetime(2019, 1, 1),
        )


def _generate_search_requests(rng):
    for request_id in range(120):
        edge_cases = [
            None,
            "",
            "?!",
            "the THE the",
            "drama 2012",
            "sci-fi",
            " ".join(WORDS * 20),
        ]
        text = rng.choices(
            [_random_words(rng), "the winter", rng.choice(edge_cases)], [5, 3, 2]
        )[0]
        yield request_id, _random_user_id(rng), text, rng.choice(
            REQUEST_SIZES
        ), datetime(2019, 1, 1)


def _generate_lookup_requests(rng):
    return [
        (lookup_id, position, _random_movie_id(rng))
        for lookup_id in range(5)
        for position in range(1, 20)
    ]


TABLE_GENERATORS = {
    "ratings": _generate_ratings,
    "rating_lines": _generate_rating_lines,
    "movies": _generate_movies,
    "links": _generate_links,
    "posters": _generate_posters,
    "movie_changes": _generate_movie_changes,
    "movie_models": lambda rng: _generate_models(rng, [*MOVIE_IDS, 888, 999]),
    "user_models": lambda rng: _generate_models(rng, USER_IDS),
    "factor_exports": _generate_factor_exports,
    "rec_requests": _generate_rec_requests,
    "search_requests": _generate_search_requests,
    "lookup_requests": _generate_lookup_requests,
}
