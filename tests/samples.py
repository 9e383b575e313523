"""A sample song catalog and event log, small enough to verify by hand, with row and file helpers.

All names are synthetic.
"""

import json
from pathlib import Path

from starloom.operators.literals import create_literal_df
from starloom.plans.events import LOG_KEYS
from starloom.sources.datasets import EVENT_DDL

JSON_PATHS_FILE = str(Path(__file__).parents[1] / "conf" / "log_json_paths.json")

_SONG_KEYS = (
    "song_id title artist_id artist_name artist_location artist_latitude artist_longitude "
    "duration year"
).split()
SONGS = [
    dict(zip(_SONG_KEYS, values), num_songs=1)
    for values in [
        ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 200.2, 2001),
        ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 200.2, 2001),
        ("S2", "Alpha", "A1", "Ann", "", None, None, 310.0, 0),
        ("S3", "Beta", "A2", "Bob", " ", None, None, 152.6, 1999),
        (None, "Gamma", None, "Cy", "Rome", 41.9, 12.4, 99.0, 2010),
    ]
]

_EVENT_KEYS = (
    "page userId gender level sessionId ts song artist length userAgent".split()
)
EVENTS = [
    dict(
        zip(_EVENT_KEYS, values),
        firstName=values[1],
        lastName=values[1],
        location="Town",
    )
    for values in [
        (
            "NextSong",
            "1",
            "F",
            "free",
            7,
            1541903636796,
            "Alpha",
            "Ann",
            200.4,
            "Pocket Mobile",
        ),
        (
            "NextSong",
            "1",
            "F",
            "free",
            7,
            1541903636796,
            "Alpha",
            "Ann",
            200.4,
            "Pocket Mobile",
        ),
        ("NextSong", "1", "F", "paid", 8, 1546214400000, "Beta", "Bob", 153.4, "Desk"),
        ("NextSong", "2", "M", "free", 9, 1541903636100, "Nope", "Ann", 1.0, None),
        ("Home", "", None, "free", 10, 1541990000000, None, None, None, "Desk"),
        ("Error", "3", "M", "paid", 11, 1542000000000, "Gamma", "Cy", 99.0, "MOBILE"),
    ]
]
# This play's song appears twice in the catalog, so it yields two fact rows without deduplication.
ANONYMOUS_PLAY = {**EVENTS[0], "userId": ""}


def write_file(path, *lines):
    """Write lines to a file, creating parent directories. Non-string lines are written as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_bytes("".join(f"{text}\n" for text in texts).encode())


def write_inputs(root):
    """Write the sample song files and one log file each for November and December."""
    for i, song in enumerate(SONGS):
        write_file(root / f"song_data/A/B/C/T{i}.json", song)
    write_file(
        root / "log_data/2018/11/2018-11-12-events.json", *EVENTS[:2], *EVENTS[3:]
    )
    write_file(root / "log_data/2018/12/2018-12-31-events.json", EVENTS[2])


def make_play(**overrides):
    """Build a parsed log row, defaulting to a song play by user 1 in session 1."""
    defaults = {
        "log_file": "a",
        "page": "NextSong",
        "userid": "1",
        "sessionid": 1,
        "ts": 0,
    }
    return {**defaults, **overrides}


def make_log_df(spark, rows):
    """Build a parsed log DataFrame from row dicts."""
    columns = ["log_file", *map(str.lower, LOG_KEYS)]
    values = ([row.get(column) for column in columns] for row in rows)
    return create_literal_df(spark, values, f"log_file string, {EVENT_DDL}")


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
