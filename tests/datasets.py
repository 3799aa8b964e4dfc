"""Small synthetic raw tables for tests.

All names, addresses and messages are fictitious, and many are deliberately malformed. Values have
low cardinality so that ties, duplicates, nulls and boundary cases are common.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.raw import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "tab\there",
    "back\\slash",
    "\uffee",
    "🎯",
    "#1",
]
EDGE_CASE_HOSTS = [
    None,
    "",
    "tavo.quillfen.example",
    "tavo.quillfen.example",
    "TAVO.QUILLFEN.EXAMPLE",
    "tavo.quillfen.example ",
    "miru.quillfen.example",
    "quillfen.example",
    "tavo.example",
]
INVALID_LOG_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023-02-30 10:00:00",
    "2023-02-01 24:00:00",
    "2023-02-01 23:59:60",
    "2023-02-01T10:00:00",
    "2023-2-1 1:0:0",
    "2023-02-01",
    " 2023-02-01 10:00:00",
    "2023-02-01 10:00:00\n",
    "2023-02-01 10:00:00.",
    "2023-02-01 10:00:00+01:00",
    "0000-01-01 00:00:00",
]
_VALID_EVENT_TIME_FIELD = '"event_time":"2023-03-01T00:00:00.000Z"'
MALFORMED_MESSAGES = [
    None,
    "",
    "null",
    "42",
    "upstream timed out",
    "{}",
    "{" + _VALID_EVENT_TIME_FIELD,
    "{" + _VALID_EVENT_TIME_FIELD + ',"headers":{"a":1}',
    "{" + _VALID_EVENT_TIME_FIELD + "} trailing",
    "{" + _VALID_EVENT_TIME_FIELD + "},{}",
    "[{" + _VALID_EVENT_TIME_FIELD + "}]",
    "{" + _VALID_EVENT_TIME_FIELD.replace('"', "'") + "}",
    '{"ip":"a","event_time":"2023-03-01T00:00:00Z"}',
    '{"ip":"a","event_time":"2023-03-01T00:00:00.000000Z"}',
    '{"ip":"a","event_time":"2023-02-30T00:00:00.000Z"}',
    '{"ip":"a","nested":{' + _VALID_EVENT_TIME_FIELD + "}}",
]
EDGE_CASE_CSV_LINES = [
    "",
    " ",
    "match_id,player_gamertag,player_total_kills,player_total_deaths,player_total_assists",
    "m1,ann,1,2",
    "m1,ann,1,2,3,",
    ",ann,1,2,3",
    'm1,"",1,2,3',
    ",,x,,",
    'm1,"ann,1,2,3',
    'm1,"ann"x,1,2,3',
    'm1,an"n,1,2,3',
    "m1,ann, 1,2,3",
    "m1,ann,1.0,2,3",
    "m1,ann,2147483648,2,3",
    "m1,ann,١,2,3",
    "m1,ann,-,2,3",
    'm2,"a,""b""",-2147483648,"+007",""',
    "m3,bob,,,",
]


def create_arrow_table(rows: Sequence[tuple], ddl: str) -> pa.Table:
    """Create an Arrow table from tuples and a flat DDL schema."""
    fields = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples; `schema` is a flat DDL schema or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_source(source_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all raw tables to `source_dir` as Parquet; omitted tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def message(
    timestamp: datetime, ip: str | None = "a", url: str | None = "/", **fields: object
) -> str:
    """Build a JSON web traffic message."""
    event_time = timestamp.isoformat(timespec="milliseconds") + "Z"
    return json.dumps(
        {"ip": ip, "host": "h", "url": url, "event_time": event_time, **fields}
    )


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate dirty data for all raw tables, respecting declared keys and required columns."""
    rng = random.Random(seed)
    return {
        **_generate_film_tables(rng),
        **_generate_game_tables(rng),
        **_generate_web_tables(rng),
        **_generate_arena_tables(rng),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 20
    rng.shuffle(rows)
    return rows


def _generate_film_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    years = [
        None,
        1950,
        1999,
        2000,
        2001,
        2019,
        2020,
        2021,
        2021,
        2022,
        2022,
        2023,
        2023,
        2031,
    ]
    ratings = [
        None,
        *map(Decimal, ["1.0", "6.0", "6.1", "7.0", "7.9", "8.0", "8.1", "10.0"]),
    ]
    actor_films = [
        (
            choice([None, None, None, *EDGE_CASE_STRINGS]),
            choice(["a0", f"a{rng.randrange(12)}", f"a{rng.randrange(90)}"]),
            choice(EDGE_CASE_STRINGS),
            choice(["f0", *(f"f{rng.randrange(160)}" for _ in range(7))]),
            choice(years),
            choice([None, 0, 5]),
            choice(ratings),
        )
        for _ in range(260)
    ]
    return {"actor_films": _add_duplicates(rng, actor_films)}


def _generate_game_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    dates = [
        None,
        date(2021, 5, 1),
        *(date(2023, 1, day) for day in (2, 3, 3, 4, 9, 20)),
    ]
    games = [
        (rng.randrange(16), choice(dates), choice([None, 2020, 2021, 2022]), 1, 2)
        for _ in range(22)
    ]
    game_details = [
        (
            choice([None, *range(18)]),
            choice([None, 1, 1, 1, 2]),
            choice([None, *range(6)]),
            choice([None, "Ann", "ann"]),
            *(choice([None, 3, 3, 3]) for _ in range(4)),
        )
        for _ in range(200)
    ]
    game_details = _add_duplicates(rng, game_details)
    sequence_numbers = rng.sample(range(-500, 500), len(game_details))
    return {
        "games": games,
        "game_details": [
            (seq, *row) for seq, row in zip(sequence_numbers, game_details, strict=True)
        ],
    }


def _generate_web_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    # 02:30 on 2023-03-12 falls in the DST gap of the test session's time zone.
    days = [
        date(2022, 12, 31),
        *(date(2023, 2, day) for day in (1, 2, 3, 7, 8, 10, 27, 28)),
    ]
    days += [*(date(2023, 3, day) for day in (1, 4, 5, 11, 12)), date(2023, 5, 31)]

    def generate_timestamp(start: datetime, steps: int) -> datetime:
        jitter = timedelta(milliseconds=choice([0, 0, 0, 1, -1, 15_000, 15_001]))
        return start + timedelta(seconds=150 * rng.randrange(steps)) + jitter

    def generate_hit() -> tuple:
        day = choice(days)
        event_time = generate_timestamp(
            datetime.fromisoformat(f"{day} {choice(['02:25', '23:55'])}"), 5
        )
        raw_timestamp = event_time.isoformat(
            " ", choice(["seconds", "milliseconds", "microseconds"])
        )
        user_id = choice([None, 1, 1, -2, rng.randrange(40)])
        device_id = choice(
            [None, *(abs(user_id or 0) // 2 * 3 + offset for offset in (0, 0, 1, 3))]
        )
        load_date = day + timedelta(days=choice([0, 0, 0, 2, 30, -1]))
        return (
            user_id,
            device_id,
            choice(EDGE_CASE_HOSTS),
            choice([None, "", "/"]),
            raw_timestamp,
            load_date,
        )

    hits = [generate_hit() for _ in range(400)]
    hits += [
        (1, 1, "tavo.example", "/", raw_timestamp, choice(days))
        for raw_timestamp in INVALID_LOG_TIMESTAMPS * 2
    ]
    hits += [(*row[:5], choice(days)) for row in hits[:40]]

    referrers = [
        None,
        "",
        "bookmark",
        "://",
        "HTTPS://Seek.Example:80/a",
        "a://b#c://d",
        "x://?y",
    ]
    geodata_values = [None, "unknown", "[]", "{}"]
    geodata_values += ['{"country":null}', '{"country":"XA"}', '{"country":"xa "}']
    geodata_values += ['{"country":"XB"', '{"city":{"country":"XC"}}']
    payloads = [
        message(
            generate_timestamp(
                choice([datetime(2023, 2, 28, 23, 20)] * 9 + [datetime(2023, 2, 27)]),
                30,
            ),
            ip=choice([None, "", "192.0.2.1", "192.0.2.1", "192.0.2.2"]),
            url=choice([None, "", "/🎯"]),
            host=choice(EDGE_CASE_HOSTS),
            referrer=choice(referrers),
            geodata=choice(geodata_values),
        )
        for _ in range(400)
    ]
    payloads = _add_duplicates(rng, payloads) + MALFORMED_MESSAGES
    msg_ids = [*range(-50, len(payloads) - 150), *rng.sample(range(2**14, 2**62), 100)]
    rng.shuffle(msg_ids)
    arrival_times = [datetime(2023, 2, 28, 23, 59, 59, 999_999), datetime(2023, 3, 1)]
    return {
        "web_events": _add_duplicates(rng, hits),
        "web_stream": [
            (msg_id, rng.randrange(3), choice(arrival_times), payload)
            for msg_id, payload in zip(msg_ids, payloads, strict=True)
        ],
    }


def _generate_arena_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    end_times = [
        None,
        *(datetime(2023, 1, 31, 23, 59, 59, micros) for micros in (999_999, 999_000)),
    ]
    end_times += [
        datetime(2023, 2, 1),
        datetime(2023, 3, 12, 2, 30),
        datetime(2024, 2, 29),
    ]
    players = [
        None,
        "",
        "ann",
        "ann",
        "Ann",
        "ann ",
        'a,"b"',
        "bob",
        "🎯",
        "\uffee",
        *"cdefgh",
    ]
    descriptions = [*EDGE_CASE_STRINGS, "two\nlines", "two\r\nlines", "two\rlines"]

    def generate_match_id() -> str:
        return choice(["m1", f"m{rng.randrange(5)}", f"m{rng.randrange(40)}"])

    def generate_stat() -> int | None:
        return choice([None, 0, 1, 2, 2, 7, 7, 2**31 - 1])

    matches = [
        (
            f"m{n}",
            choice([None, "p", "P"]),
            choice([None, "x", "y", "z", "?"]),
            choice([None, True, True]),
            choice(end_times),
        )
        for n in range(1, 34)
    ]
    match_details = [
        (
            generate_match_id(),
            choice(players),
            choice([None, 0, 0, 1, 1]),
            *(generate_stat() for _ in range(4)),
            choice([None, True, False]),
        )
        for _ in range(300)
    ]
    medal_awards = [
        (
            generate_match_id(),
            choice([*players, "spectator"]),
            choice([None, *range(7)]),
            generate_stat(),
        )
        for _ in range(300)
    ]
    csv_lines = [
        f"{generate_match_id()},{choice(['ann', 'ann ', 'new'])},{n},,{-n}"
        for n in range(40)
    ]
    medal_names = [
        "KillingSpree",
        "KillingSpree",
        "killingspree",
        "Killing Spree",
        None,
        "",
    ]
    return {
        "arena_matches": matches,
        "match_details": _add_duplicates(rng, match_details),
        "medals_matches_players": _add_duplicates(rng, medal_awards)
        + [("m1", "unadorned", None, 1)],
        "medals": [
            (n, name, choice(EDGE_CASE_STRINGS), choice(descriptions))
            for n, name in enumerate(medal_names)
        ],
        "maps": [
            (mapid, choice(EDGE_CASE_STRINGS), description)
            for mapid, description in zip("xyzabcdefghi", descriptions, strict=True)
        ],
        "match_detail_csv": [
            (n, "a.csv", line)
            for n, line in enumerate(csv_lines + EDGE_CASE_CSV_LINES * 2)
        ],
    }
