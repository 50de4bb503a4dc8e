"""A small synthetic catalogue with a high proportion of edge cases."""

import random
from datetime import timedelta

from tests.helpers import NA, at, change, person, title

GENRES = ["Drama", "Comedy", "Ghost", "Épopée"]
HOT_TITLE, HOT_DIRECTOR = "tt1", "nm1"

# Deliberately malformed values, mixed with exact boundary values.
_NOT_INTEGERS = [
    None,
    NA,
    "",
    " ",
    "12.5",
    "1e2",
    "19xx",
    "3000000000",
    "\t90",
    "90\n",
    "١٩٩٩",
]
_YEARS = [
    "1873",
    "1874",
    "2027",
    "2028",
    " 1999 ",
    "+2015",
    "002014",
    "-1",
    *_NOT_INTEGERS,
]
_RUNTIMES = [
    "0",
    "1",
    "59",
    "60",
    "89",
    "90",
    "119",
    "120",
    "150",
    "800",
    "801",
    *_NOT_INTEGERS,
]
_VOTES = [
    "-1",
    "0",
    "999",
    "1000",
    " 10000",
    "99999",
    "100000",
    "2147483647",
    *_NOT_INTEGERS,
]
_RATINGS = [
    "0",
    "-0.0",
    "10",
    "1e1",
    "7.",
    ".5",
    " 8.075 ",
    "6.125",
    "10.1",
    "-1",
    "1e999",
]
_RATINGS += [None, NA, "", "7,5", "NaN", "Infinity", "7d", "0x1p2", "."]
_NAMES = [
    None,
    NA,
    "",
    " ",
    "Twin",
    " twin ",
    "TWIN",
    "Two  Words",
    "two words",
    '"Open',
    "a\\b",
]
_NAMES += ["Ünï", "\U0001f3ac", "～", "tab\there", "\0nul\0"]
_GENRE_ITEMS = ["", NA, " Drama", "drama", "Misc"]
_DELAYS = [timedelta(days=days) for days in (-1, 3, 7, 20)] + [
    timedelta(days=7, microseconds=1)
]


def make_edge_case_rows(n_titles=700, n_people=90, seed=11):
    """Generate deterministic rows for every input table."""
    rng = random.Random(seed)

    def maybe_replace(value, edge_cases, rate=0.15):
        return rng.choice(edge_cases) if rng.random() < rate else value

    def pick_title_key(hot_rate=0.0, max_id=n_titles + 30):
        return maybe_replace(f"tt{rng.randint(1, max_id)}", [HOT_TITLE], hot_rate)

    def make_title_row(key):
        genres = [
            maybe_replace(rng.choice(GENRES), _GENRE_ITEMS)
            for _ in range(rng.randint(1, 4))
        ]
        return title(
            key,
            maybe_replace(f"Story {rng.randint(1, 200)}", _NAMES, 0.3),
            maybe_replace(str(rng.randint(1995, 2025)), _YEARS),
            maybe_replace(str(rng.randint(50, 170)), _RUNTIMES, 0.3),
            maybe_replace(",".join(genres), [None, NA], 0.1),
            maybe_replace("movie", ["Movie", "short", None], 0.08),
        )

    def make_rating_and_votes():
        rating = maybe_replace(f"{rng.gauss(6.5, 1):.1f}", _RATINGS)
        return rating, maybe_replace(str(int(10 ** rng.uniform(2.5, 5.5))), _VOTES)

    def pick_director_key():
        key = maybe_replace(f"nm{rng.randint(1, n_people + 5)}", [HOT_DIRECTOR], 0.3)
        return maybe_replace(key, ["", NA], 0.03)

    def make_crew_row(key):
        directors = [
            pick_director_key() for _ in range(maybe_replace(1, [2, 2, 2, 3, 12], 0.12))
        ]
        return (
            key,
            maybe_replace(",".join(directors), [None, NA], 0.1),
            maybe_replace(NA, [None, "nm2"]),
        )

    def pick_event_time():
        # Use half-hour slots around two month ends to get gaps of exactly 30 minutes and 24 hours.
        slot = at(rng.choice([29, 30, 31, 37, 58, 59]), minutes=30 * rng.randint(0, 47))
        return slot + timedelta(microseconds=maybe_replace(0, [-1, 1]))

    def pick_arrival_time(event_time):
        return event_time + maybe_replace(timedelta(0), _DELAYS, 0.4)

    def make_update_row():
        event_time = pick_event_time()
        key = pick_title_key(
            hot_rate=0.1, max_id=maybe_replace(20, [n_titles + 30], 0.6)
        )
        return (
            key,
            *make_rating_and_votes(),
            maybe_replace(event_time, [None], 0.03),
            pick_arrival_time(event_time),
        )

    def make_change_row(change_id):
        event_time = maybe_replace(pick_event_time(), [at(31)], 0.3)
        row = make_title_row(
            pick_title_key(max_id=maybe_replace(20, [n_titles + 30], 0.6))
        )
        return change(
            change_id,
            row,
            event_time,
            pick_arrival_time(event_time),
            rng.random() < 0.25,
        )

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), len(rows) * 11 // 10
        )

    def make_keys():
        duplicates = [pick_title_key(hot_rate=0.6) for _ in range(n_titles // 2)]
        return [
            f"tt{number}" for number in range(1, n_titles) if rng.random() < 0.95
        ] + duplicates

    person_ids = [*range(1, n_people), *rng.choices(range(1, n_people), k=30)]
    return {
        "title_basics": add_duplicates(
            [title(HOT_TITLE, "", "1874", "1"), *map(make_title_row, make_keys())]
        ),
        "title_ratings": add_duplicates(
            [(key, *make_rating_and_votes()) for key in make_keys()]
        ),
        "title_crew": add_duplicates(
            [make_crew_row(key) for key in make_keys()[: n_titles + 40]]
        ),
        "name_basics": add_duplicates(
            [person(f"nm{n}", maybe_replace("Ana", _NAMES, 0.5)) for n in person_ids]
        ),
        "rating_updates": add_duplicates([make_update_row() for _ in range(3000)]),
        "title_changes": add_duplicates(
            [make_change_row(n) for n in rng.sample(range(1000), 300)]
        ),
        "dump_lines": _make_dump_lines(),
        "allowed_genres": [(genre,) for genre in [*GENRES, "Unused"]],
    }


def _make_dump_lines():
    header = "tconst\ttitleType\tprimaryTitle\tstartYear\truntimeMinutes\tgenres"
    body = [
        'tt1\tmovie\t"Open\t1999\t\\N\t',
        "",
        " \t ",
        "tt2\tshort",
        header,
        "\t" * 9 + "x",
    ]
    files = {
        (-1, "title.basics.tsv.gz"): [header, *body, *body],
        (-1, "title.crew.tsv.gz"): ["directors\ttconst\twriters"],
        (2, "title.basics.tsv.gz"): [
            "genres\ttconst\ttconst\tStartYear\t",
            *body,
            "a\rb\tc\nd",
        ],
        (2, "title.ratings.tsv.gz"): ["tconst\taverageRating\tnumVotes", "tt1\t7.0\t5"],
        (3, "title.basics.tsv.gz"): ["", header, *body],
        (3, "Title basics (2)+%.tsv.gz"): [header, *body],
    }
    return [
        (*file_key, 10 * index - 5, line)
        for file_key, lines in files.items()
        for index, line in reversed(list(enumerate(lines)))
    ]
