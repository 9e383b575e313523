"""Generate small edge-case datasets. All data is synthetic, including the corrupted text."""

import json
import random
import unicodedata
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.plans.events import LOG_KEYS
from starloom.sources.datasets import EVENT_DDL, LINE_DDL, SONG_DDL

SCHEMAS = {
    "activity_log": f"log_file string, {EVENT_DDL}",
    "song_catalog": f"song_file string, {SONG_DDL}",
    "log_lines": LINE_DDL,
    "export_lines": LINE_DDL,
    "song_files": "file_path string, modified_at timestamp, file_text string",
    "prior_users": (
        "user_id string, first_name string, last_name string, gender string, level string"
    ),
    "scheduled_runs": "run_id bigint, execution_date timestamp, run_kind string",
    "quality_checks": (
        "check_id bigint, suite string, target_table string, metric string, "
        "target_column string, comparison string, threshold bigint"
    ),
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " \t\x0b\f",
        "\u00a0",
        " padded ",
        "12",
        "true",
        "null",
        "\uffff",
        "😀",
    ),
    *("x" * 256, "x" * 257, "a" + "é" * 200, "日" * 86, " " * 300),
    *("q\"uo'te\\", "a,b|c", "two\nlines"),
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "-7",
    "7.0",
    " 7",
    "7\n",
    "٧",
    "9" * 18,
    "9" * 19,
    "1" * 300,
]
EDGE_CASE_FLOATS = [
    None,
    0.0,
    -0.5,
    0.49999999999999994,
    1.0,
    86400.0,
    86400.5,
    1e18,
    1e300,
]
EDGE_CASE_FLOATS += [float("nan"), float("inf")]
EDGE_CASE_INTEGERS = [None, -1, 0, 2**31 - 1, 2**31, 2**63 - 1]
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        '""',
        '" "',
        "true",
        "[]",
        '{"a": 1}',
        '"12"',
        '"12.0"',
        '"12.5"',
        '"-12.5"',
        '"+1"',
    ),
    *(
        '"1e3"',
        "1e3",
        "12.0",
        "12.5",
        "-0.5",
        "2147483648",
        "9223372036854775808",
        "1e30",
        '".5"',
    ),
    *(
        '"999999999999999999.4"',
        '"999999999999999999.5"',
        json.dumps("é" * 129),
        '"n/a"',
    ),
]
INVALID_JSON_RECORDS = ["", " \t", "[]", "7", "null", "plain words"]
INVALID_JSON_RECORDS += ['{"a": 1', "{} {}", "{}]", "{},{}", "{} x"]

ARTISTS = ["Ann", "Bob & Co", "Zoë", "Ｚ", "😀 Band", "ann", "Dee", "Eve"]
TITLES = ["Alpha", "Alphas", "Café Noir", "B", "Gamma Ray (Live)"]
# Near a DST transition, week, month and year boundaries, and both limits of the valid range.
BASE_TIMESTAMPS_MS = [
    1541321000000,
    1543621800000,
    1546213800000,
    1546300200000,
    1547423400000,
    1552183800000,
]
BASE_TIMESTAMPS_MS += [0, 4133970000000]
EVENT_GAPS_MS = [0, 0, 1, 999, 1000, 100000, 300000, 300001, 1800000, 1800001, 3600000]
LOG_FILES = [
    "log_data/2018/11/2018-11-04-events-0.json",
    "log_data/2018/11/2018-11-31-events-0.json",
    "log_data/2018/12/2018-12-31-events-0.json",
    "log_data/2018/12/resent/events.json",
    "log_data/2019/01/2019-01-14-events-0.json",
    "log_data/2019/011/2019-01-15.json",
    "elsewhere/2019-01-02.json",
]


def write_datasets(data_dir, datasets):
    """Write a mapping of dataset names to row dicts as Parquet files in `data_dir`."""
    for name, rows in datasets.items():
        columns = (column.split() for column in SCHEMAS[name].split(","))
        schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_datasets(seed=7):
    """Generate rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    catalog = [
        {"song_file": _generate_song_path(rng, i), **_generate_song(rng)}
        for i in range(150)
    ]
    events = _generate_log(rng)
    return {
        "activity_log": events,
        "song_catalog": catalog,
        "log_lines": _generate_log_lines(rng, events),
        "export_lines": _generate_export_lines(rng, events),
        "song_files": [_generate_song_file(rng, i) for i in range(150)],
        "prior_users": [_generate_prior_user(rng) for _ in range(20)],
        "scheduled_runs": [
            {
                "run_id": i,
                "execution_date": datetime(year, month, day, 23),
                "run_kind": "manual",
            }
            for i, (year, month, day) in enumerate(
                [
                    (2018, 10, 31),
                    (2018, 11, 30),
                    (2018, 11, 30),
                    (2018, 12, 31),
                    (2019, 1, 1),
                ]
            )
        ],
        "quality_checks": [_generate_quality_check(rng, i) for i in range(60)],
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _length(rng):
    return _maybe_edge_case(
        rng, rng.choice([199.5, 200.0, 200.4, 200.5, 153.0, 301.0]), EDGE_CASE_FLOATS
    )


def _maybe_misspell(rng, text):
    decomposed = unicodedata.normalize("NFD", text)
    variants = [
        text.upper(),
        f" {text}\t",
        decomposed,
        text[1:],
        f"{text}xy",
        f"xyz{text}",
    ]
    return _maybe_edge_case(
        rng, _maybe_edge_case(rng, text, variants, 0.12), EDGE_CASE_STRINGS, 0.04
    )


def _generate_song(rng):
    special_ids = [
        "007",
        "a/b=c",
        "__HIVE_DEFAULT_PARTITION__",
        "x._COPYING_",
        "%41",
        "Ann",
    ]
    return {
        "num_songs": _maybe_edge_case(rng, 1, EDGE_CASE_INTEGERS),
        "artist_id": _maybe_edge_case(
            rng, f"AR{rng.randrange(25)}", EDGE_CASE_STRINGS + special_ids, 0.25
        ),
        "artist_name": _maybe_edge_case(
            rng, rng.choice(ARTISTS), EDGE_CASE_STRINGS, 0.15
        ),
        "artist_latitude": _maybe_edge_case(
            rng, rng.choice([-12.5, 90.0, 90.5]), EDGE_CASE_FLOATS, 0.3
        ),
        "artist_longitude": _maybe_edge_case(
            rng, rng.choice([0.5, -180.0]), EDGE_CASE_FLOATS, 0.3
        ),
        "artist_location": _maybe_edge_case(
            rng, rng.choice(["Oslo", "Rome"]), EDGE_CASE_STRINGS, 0.2
        ),
        "song_id": _maybe_edge_case(
            rng, f"SO{rng.randrange(120):017d}", EDGE_CASE_STRINGS, 0.15
        ),
        "title": _maybe_edge_case(rng, rng.choice(TITLES), EDGE_CASE_STRINGS, 0.15),
        "duration": _length(rng),
        "year": _maybe_edge_case(
            rng, rng.choice([0, 9, 1999, 2000]), EDGE_CASE_INTEGERS, 0.2
        ),
    }


def _generate_log(rng):
    rows = []
    for session_index in range(70):
        ts = rng.choice(BASE_TIMESTAMPS_MS)
        user_id = rng.randrange(1, 16)
        for item_index in range(rng.randrange(1, 22)):
            ts = min(ts + rng.choice(EVENT_GAPS_MS), BASE_TIMESTAMPS_MS[-1] + 3600000)
            event = _generate_event(rng, 2**33 + session_index, item_index, ts, user_id)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                rows.append({"log_file": rng.choice(LOG_FILES), **event})
    rng.shuffle(rows)
    return rows


def _generate_event(rng, session_id, item_index, ts, user_id):
    pages = [
        "Like",
        "Dislike",
        "SaveSong",
        "Error",
        "Advert",
        "Cancel",
        "nextsong",
        None,
    ]
    user_agents = ["Pocket MOBILE", "Automobile", "Desk", "MOBİLE"]
    return {
        "artist": _maybe_misspell(rng, rng.choice(ARTISTS)),
        "auth": _maybe_edge_case(rng, "Logged In", EDGE_CASE_STRINGS, 0.02),
        "firstname": _maybe_edge_case(rng, f"First{user_id}", EDGE_CASE_STRINGS),
        "gender": _maybe_edge_case(
            rng, "FM"[user_id % 2], [None, "", "Female", "Ñ"], 0.15
        ),
        "iteminsession": _maybe_edge_case(
            rng,
            item_index,
            [*EDGE_CASE_INTEGERS, item_index - 1, item_index - 1, item_index - 1],
            0.15,
        ),
        "lastname": _maybe_edge_case(rng, f"Last{user_id}", EDGE_CASE_STRINGS),
        "length": _length(rng),
        "level": _maybe_edge_case(
            rng, rng.choice(["free", "free", "paid"]), [None, "", "PAID"]
        ),
        "location": _maybe_edge_case(rng, f"Town {user_id % 3}", EDGE_CASE_STRINGS),
        "method": "PUT",
        "page": _maybe_edge_case(rng, "NextSong", pages, 0.35),
        "registration": _maybe_edge_case(rng, 1540000000000.0, EDGE_CASE_FLOATS),
        "sessionid": _maybe_edge_case(rng, session_id, EDGE_CASE_INTEGERS),
        "song": _maybe_misspell(rng, rng.choice(TITLES)),
        "status": _maybe_edge_case(rng, 200, [*EDGE_CASE_INTEGERS, 399, 400], 0.2),
        "ts": _maybe_edge_case(rng, ts, [None]),
        "useragent": _maybe_edge_case(rng, rng.choice(user_agents), EDGE_CASE_STRINGS),
        "userid": _maybe_edge_case(rng, str(user_id), EDGE_CASE_IDS, 0.12),
    }


def _to_corrupted_json(rng, record, separator):
    members = []
    for key, value in record.items():
        # Use only standard JSON values and valid timestamps.
        text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
        text = "null" if text in ("NaN", "Infinity") else text
        text = _maybe_edge_case(rng, text, EDGE_CASE_JSON_VALUES, 0.03)
        members.append(f'"{_maybe_edge_case(rng, key, [key.upper()], 0.01)}": {text}')
    members += [
        f'"extra{i}": {rng.choice(EDGE_CASE_JSON_VALUES[i::6])}'
        for i in range(rng.randrange(4))
    ]
    members += ['"flag": false', '"tags": [1]', '"device": {}', '"nothing": null']
    rng.shuffle(members)
    return _maybe_edge_case(
        rng, f" {{{separator.join(members)}}} ", INVALID_JSON_RECORDS, 0.12
    )


def _make_line_rows(path, lines):
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_log_lines(rng, events):
    records = [{key: row[key.lower()] for key in LOG_KEYS} for row in events[:400]]
    lines = [_to_corrupted_json(rng, record, ", ") for record in records]
    paths = [
        "log_data/2018/11/a.json",
        "log_data_retry/b.json",
        "log_data.json",
        "trial/log_data/c",
    ]
    rows = [
        row
        for i, path in enumerate(paths)
        for row in _make_line_rows(path, lines[i :: len(paths)])
    ]
    valid_line = '{"page": "NextSong", "ts": 5, "userId": 0, "sessionId": 1}'
    return (
        rows
        + _make_line_rows("log_data/_good.json", [valid_line, " "])
        + _make_line_rows("log_data/no plays", ["{}"])
    )


def _generate_export_lines(rng, events):
    def make_delimited_line(values, delimiter):
        fields = [
            "" if value is None else str(value).replace("\n", "\r") for value in values
        ]
        edge_cases = [" 1", "1.", "1e3", "-0.5", "3.000", "n/a", '"1"']
        text = delimiter.join(
            _maybe_edge_case(rng, field, edge_cases, 0.01) for field in fields
        )
        return _maybe_edge_case(
            rng, text, ["", " ", text + delimiter, text[:20], text + "\r"], 0.1
        )

    event_lines = [
        make_delimited_line((row[key.lower()] for key in LOG_KEYS), ",")
        for row in events[:200]
    ]
    song_lines = [
        make_delimited_line(_generate_song(rng).values(), "|") for _ in range(100)
    ]
    return [
        *_make_line_rows("log_export/a.csv", event_lines[:100]),
        *_make_line_rows("log_export/deep/b.csv", ["", *event_lines[100:]]),
        *_make_line_rows("log_exports.csv", event_lines[:5]),
        *_make_line_rows("song_export/a.txt", song_lines[:50]),
        *_make_line_rows("song_export/b.txt", ["", "", *song_lines[50:]]),
        *_make_line_rows("song_export/short.txt", song_lines[:1]),
    ]


def _generate_song_path(rng, index):
    subdir = "/".join(rng.choice("AAB") for _ in range(3))
    default_path = f"song_data/{subdir}/T{index}.json"
    edge_case_paths = [
        f"{default_path}.bak",
        f"trial/{default_path}",
        f"song_data/{subdir}/redo/{index}.json",
    ]
    return _maybe_edge_case(
        rng,
        default_path,
        [*edge_case_paths, f"song_data{index}", f"song_data/A/A/é x/_{index}.json"],
        0.2,
    )


def _generate_song_file(rng, index):
    return {
        "file_path": _generate_song_path(rng, index),
        "modified_at": datetime(2019, 3, 10, rng.randrange(1, 4), 30),
        "file_text": _to_corrupted_json(
            rng, _generate_song(rng), rng.choice([",", ",\r\n"])
        ),
    }


def _generate_prior_user(rng):
    return {
        "user_id": _maybe_edge_case(
            rng, str(rng.randrange(10, 22)), EDGE_CASE_IDS, 0.3
        ),
        "first_name": _maybe_edge_case(rng, "Old", EDGE_CASE_STRINGS, 0.3),
        "level": rng.choice(["free", "paid", None]),
    }


def _generate_quality_check(rng, index):
    return {
        "check_id": index * 7 % 61,
        "suite": f"suite {index % 15}",
        "target_table": _maybe_edge_case(
            rng, "activity_log", ["song_catalog", "Activity_Log", None], 0.3
        ),
        "metric": _maybe_edge_case(
            rng, rng.choice(["rows", "nulls", "distinct"]), ["median", None]
        ),
        "target_column": _maybe_edge_case(
            rng, rng.choice(["method", "length"]), ["year", "TS", None], 0.3
        ),
        "comparison": _maybe_edge_case(
            rng, rng.choice(["gt", "gte", "lt", "lte", "eq"]), ["ne", None]
        ),
        "threshold": _maybe_edge_case(rng, rng.choice([0, 1, 1, 10**6]), [None]),
    }
