"""Builders for small test feed archives. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.schemas import feeds
from playmart.sources.archive import TABLE_NAMES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
INBOX_COLUMNS = {
    "file_name": "string",
    "feed": "string",
    "record_no": "bigint",
    "csv_text": "string",
}

# The second load time falls in New York's spring-forward DST gap.
LOAD_TIMES = [
    datetime(2024, 2, 1, 3),
    datetime(2024, 3, 10, 2, 30, 0, 500),
    datetime(2024, 4, 1, 3),
]
# The last two values sort differently by UTF-8 bytes and by UTF-16 code units.
TEXTS = [
    *(
        "",
        " ",
        "a",
        "A",
        "a ",
        "NULL",
        'say "hi", twice',
        "two\nlines",
        "old\r\nmac\r",
        "back\\",
    ),
    *(
        "#1",
        "e\N{COMBINING ACUTE ACCENT}",
        "é",
        "x" * 100,
        "x" * 101,
        "\U0001f3b6" * 100,
        "～",
        "\U0001f3b6",
    ),
]
RELEASE_DATES = [
    *(
        "2019-06-14",
        "2024-02-29",
        "1999",
        "2025",
        "1582-10-10",
        "2005-07",
        "2023-02-30",
    ),
    *("0000", "0000-01-01", " 2001", "2001\n", "٢٠٠١", "", "soon"),
]
GENRE_LISTS = [
    "pop",
    "pop, rock",
    " jazz,,jazz ",
    "Pop,\tfolk,\N{NO-BREAK SPACE}ska",
    "rock,dub",
    " ",
    "",
    ",",
]
DEVICES = [
    "mobile",
    "mobile",
    "tv",
    "car",
    "Mobile",
    "mobile ",
    "",
    "web, embedded",
    "d" * 51,
]
BIRTHDATES = [
    date(2004, 2, 29),
    date(1994, 3, 1),
    date(1900, 1, 1),
    date(2031, 6, 9),
    date(2024, 3, 1),
]
DURATIONS = [0, -5, -6, 1, 29, 30, 100, 101, 900, 1800, 3600, 86_400, 400_000]
TIMESTAMPS = [
    datetime(2023, 12, 31, 23),
    datetime(2024, 1, 31, 23, 30),
    datetime(2024, 2, 22, 12),
    datetime(2024, 2, 28, 23),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 17, 23, 15),
]
MALFORMED_FIELDS = [
    "12.5",
    " 7",
    "1e3",
    "ten",
    '""',
    "2147483648",
    "9" * 19,
    "1999",
    "2023-02-30",
]


def write_archive(folder: Path, inbox=(), **feed_rows) -> str:
    """Write an archive from row tuples keyed by feed name. Omitted feeds are written empty."""
    for feed, table_name in TABLE_NAMES.items():
        columns = {field.name: field.type for field in (*feed.fields, feeds.LOADED_AT)}
        write_parquet(
            folder / f"{table_name}.parquet", columns, feed_rows.get(feed.name, ())
        )
    write_parquet(folder / "inbox_records.parquet", INBOX_COLUMNS, inbox)
    return str(folder)


def write_parquet(path: Path, columns: dict[str, str], rows) -> None:
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def to_csv_record(row) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, row))


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows from small value pools to produce many ties, conflicts and boundary cases."""
    rng = Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def make_ids(prefix: str, count: int) -> list[str]:
        return [
            *(f"{prefix}{n}" for n in range(count)),
            f"{prefix.upper()}1",
            "",
            prefix * 51,
        ]

    def pick_timestamp():
        offset = timedelta(
            minutes=15 * rng.randrange(9), microseconds=rng.choice([0, 0, 0, 1])
        )
        return pick_or_null([start + offset for start in TIMESTAMPS])

    row_factories = {
        "locations": lambda key_scale=1: (
            pick_or_null(range(-1, 7 * key_scale)),
            pick_or_null(TEXTS),
        ),
        "users": lambda key_scale=1: (
            pick_or_null(make_ids("u", 12 * key_scale)),
            pick_or_null(["ana", "ana", "ana", "", "n" * 101]),
            pick_or_null(["F", "F", "F", "M", "", "male"]),
            pick_or_null(BIRTHDATES),
            pick_or_null([1, 1, 2, 6, 99]),
        ),
        "catalog": lambda key_scale=1: (
            *(
                pick_or_null(make_ids("t", 40 * key_scale)),
                pick_or_null(TEXTS),
                pick_or_null(make_ids("al", 45)),
                pick_or_null(RELEASE_DATES),
            ),
            *(
                pick_or_null([0, 50, 100]),
                pick_or_null([0, 1, 60_000, 200_000]),
                pick_or_null(TEXTS),
                pick_or_null(make_ids("ar", 40)),
            ),
            *(
                pick_or_null(RELEASE_DATES),
                pick_or_null(TEXTS),
                pick_or_null(GENRE_LISTS),
            ),
        ),
        "sessions": lambda key_scale=1: (
            pick_or_null([*range(-5, 1100 * key_scale), 2**63 - 1, -(2**63)]),
            pick_or_null(["u0"] * 6 + make_ids("u", 14)),
            pick_timestamp(),
            pick_or_null(DEVICES),
            pick_or_null(["t0"] * 15 + make_ids("t", 30)),
            pick_or_null(DURATIONS),
            pick_or_null([1, 1, 1, 2, 3, 6, -1, 99]),
        ),
    }
    batch_sizes = {
        "locations": (6, 0, 8),
        "users": (14, 20, 20),
        "catalog": (0, 40, 25),
        "sessions": (700, 600, 0),
    }
    archive = {"inbox": [("notes.txt", "notes", 2, "not a feed")]}
    for name, make_row in row_factories.items():
        rows = [
            (*make_row(), load_time)
            for load_time, size in zip(LOAD_TIMES, batch_sizes[name])
            for _ in range(size)
        ]
        load_times = [
            load_time for load_time, size in zip(LOAD_TIMES, batch_sizes[name]) if size
        ]
        duplicates = [
            (*row[:-1], rng.choice(load_times))
            for row in rng.sample(rows, len(rows) // 4)
        ]
        archive[name] = rng.sample(rows + duplicates, len(rows) + len(duplicates))
        for file_index in range(8):
            records = [
                "any,header",
                *(to_csv_record(make_row(3)) for _ in range(file_index)),
            ]
            if file_index == 7:
                records += _build_malformed_records(feeds.BY_NAME[name])
            archive["inbox"] += [
                (f"{name}-{file_index}.csv", name, *line)
                for line in enumerate(records, 1)
            ]
    return archive


def _build_malformed_records(feed) -> list[str]:
    num_fields = len(feed.fields)
    bad_records = ["", "," * num_fields, "," * (num_fields - 2), ",".join(feed.columns)]
    non_string_indexes = [
        index for index, field in enumerate(feed.fields) if field.type != "string"
    ]
    values = [
        *MALFORMED_FIELDS,
        "+07",
        "2024-04-01",
        "2024-04-01 24:00:00",
        "2024-03-10 02:30:00.25",
    ]
    return bad_records + [
        "," * index + value + "," * (num_fields - index - 1)
        for index in non_string_indexes
        for value in values
    ]


EDGE_CASE_ROWS = generate_edge_case_rows(seed=7)
