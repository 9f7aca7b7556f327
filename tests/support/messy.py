"""Generate a small extract with a high rate of ties, key collisions and invalid values.

All names and values are synthetic, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.model import Columns, Feed
from starloom.queries.dimensions import EVENT_COLUMNS
from starloom.queries.warehouse.orders import CUSTOMERS, ORDER_COLUMNS
from starloom.sources.deliveries import LISTING_COLUMNS
from starloom.sources.uploads import UPLOAD_COLUMNS
from starloom.sports import FACT_RESULTS, FEEDS

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "batch_files": LISTING_COLUMNS,
    "processed_files": {"file_name": "string", "processed_at": "timestamp_ntz"},
    "csv_uploads": UPLOAD_COLUMNS,
    **{f"raw_{feed.name}": feed.raw_columns for feed in FEEDS},
    **{spec.name: spec.columns for spec in FACT_RESULTS.tables},
    "events": EVENT_COLUMNS,
    "customer": CUSTOMERS.columns,
    "orders": ORDER_COLUMNS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NAN, _INFINITY = float("nan"), float("inf")
_IDS = [*range(1, 40), *[999] * 12, -7, 0, 2**53, 2**53 + 1]
_NAMES = [
    "Ana Vale",
    "ana vale\t",
    "Bo, Jr",
    'Cy "Ace"',
    "Name Withheld",
    "Ёлка",
    "\U0001f3c5",
]
_NAMES += [
    "Ａ",
    "back\\slash",
    "end\\",
    '\\"',
    "#hash",
    "",
    *(f"Name {n}" for n in range(40)),
]
_GAMES = [*product((2018, 2019, 2020, 2023), ("Summer", "Winter"), ["Évora"])]
_GAMES += [(2019, "Summer", "évora"), (2019, "summer", ""), (2025, "Winter", "Oslo")]

_RAW_VALUES = {
    "athlete_id": [
        *map(str, _IDS),
        "41",
        "42",
        "43",
        " 7 ",
        "007",
        "+7",
        "7.9",
        "-7.9",
        ".5",
    ]
    + ["7\t", "1e2", "NA", " ", "", None, "9" * 20, "٧", "7\xa0"],
    "full_name": [*_NAMES[:14], " Ana Vale ", "  ", None],
    "sex": ["F", "F", "M", " M", "f", None],
    "birth_year": ["1990", "1990", "1990.0", "2001", "3000000000", "199?", None],
    "height": ["180", "180", "180.0", "1.8e2", "-1", None, "NaN", "180cm", "180d"],
    "weight": [
        "72",
        "72",
        " 72.0",
        "72.5",
        "-1",
        "",
        "Infinity",
        "inf",
        "72,5",
        "0",
        "-0",
    ],
    "year": ["2019"] * 6
    + ["2018", "2020", "2023", " 2025", "2019.5", "2030", "0", "10000", "TBD", None],
    "season": ["Summer"] * 6 + ["Winter", " Winter ", "summer", "Summer\t", "", None],
    "city": ["Évora"] * 9
    + ["évora", "Évora", "ÉVORA\xa0", "Evora", "Oslo", "  ", None],
    "sport": ["Luge", "Luge", " Luge", "Judo", "LUGE", " ", None],
    "event": ["Open, A", "Open, A", "Relay", None],
    "medal": ["Gold", "Gold ", "Silver", "Bronze", "gold", "NA", " ", "", None],
}
_LANDING_TIMES = [
    datetime(2026, 1, 5, 6),
    datetime(2026, 1, 5, 6, 0, 0, 1),
    datetime(2026, 1, 5, 6, 0, 0, 999_999),
    datetime(2026, 1, 31, 23, 59, 59, 999_999),
    datetime(2026, 2, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 9),
]
_FILENAME_TIMESTAMPS = [
    "05-01-2026_06_00",
    "31-02-2026_10_00",
    "08-03-2026_02_30",
    "01-01-2026_24_00",
    "fixes",
]
_FILENAME_TIMESTAMPS += [
    "01-02-2026_00_00",
    "again 05-01-2026_06_00",
    "[é+%20]_28-12-2025_23_59",
]
_FILENAME_TIMESTAMPS += ["15-01-2026_06_00"]
_HISTORY_TIMESTAMPS = [
    datetime(2012, 7, 1),
    datetime(2018, 3, 11, 2, 30),
    datetime(2019, 1, 1),
    datetime(2019, 1, 1, 0, 0, 0, 1),
    datetime(2019, 7, 1),
    datetime(2020, 2, 29, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 1),
    datetime(2025, 12, 31),
]


def write_extract(folder: Path, rows_by_table: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each extract table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **_generate_raw_tables(rng),
        **_generate_star_tables(rng),
        **_generate_other_domain_tables(rng),
        "csv_uploads": _generate_uploads(rng),
    }


def _sample_rows(
    rng: random.Random, count: int, *column_values: Sequence
) -> list[tuple]:
    """Return ``count`` random rows plus duplicates of the first 10%."""
    rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
    return rows + rows[: count // 10]


def _generate_raw_tables(rng: random.Random) -> dict[str, list[tuple]]:
    unmatched_files = ("games.csv", "Results_x.csv", "athletes_x.csv.tmp")
    listing = [(name, _LANDING_TIMES[-1]) for name in unmatched_files]
    tables = {
        "batch_files": listing,
        "processed_files": [("games_gone.csv", _LANDING_TIMES[0])],
    }
    for feed, row_count in zip(FEEDS, (45, 4, 90)):
        raw_rows = tables[f"raw_{feed.name}"] = []
        batches = [
            _sample_rows(rng, row_count, *(_RAW_VALUES[name] for name in feed.columns))
            for _ in _FILENAME_TIMESTAMPS
        ]
        batches[1], batches[6], batches[8] = [], batches[0][::-1], batches[0][:-1]
        for suffix, batch in zip(_FILENAME_TIMESTAMPS, batches):
            name, landed_at = f"{feed.name}_{suffix}.csv", rng.choice(_LANDING_TIMES)
            listing.append((name, landed_at if batch else _LANDING_TIMES[2]))
            timestamps = [landed_at] * 30 + _LANDING_TIMES
            raw_rows += [(name, rng.choice(timestamps), *fields) for fields in batch]
        tables["processed_files"] += [
            rng.choice(listing[-len(_FILENAME_TIMESTAMPS) :])
        ] * 2
    return tables


def _generate_star_tables(rng: random.Random) -> dict[str, list[tuple]]:
    athlete_keys = range(-60, 60)
    athletes = _sample_rows(
        rng,
        150,
        athlete_keys,
        [*_IDS, None, None],
        [*_NAMES, None],
        ["F", "F", "F", " f", "M", "", None],
        [1990, 1990, 1990, 2001, 1800, 2030, None],
        [180.0, 180.0, 165.0, -1.0, None, _NAN],
        [72.0, 72.0, 72.5, 60.0, -1.0, None, _INFINITY, 0.0],
        _HISTORY_TIMESTAMPS,
        [*_HISTORY_TIMESTAMPS, datetime(2031, 1, 1), None, None, None, None],
        [True, False],
    )
    # The first two editions share a surrogate key, and one row is duplicated.
    games = [
        (max(index, 1), *edition)
        for index, edition in enumerate(rng.sample(_GAMES, 11))
    ]
    facts = _sample_rows(
        rng,
        900,
        [*athlete_keys, *[athletes[0][0]] * 40],
        range(12),
        ["Luge", "Luge", "Judo", "", None],
        _RAW_VALUES["event"],
        _RAW_VALUES["medal"],
        _HISTORY_TIMESTAMPS[-4:],
    )
    return {
        "dim_athlete": athletes,
        "dim_games": [*games, games[4]],
        "fact_results": facts,
    }


def _generate_other_domain_tables(rng: random.Random) -> dict[str, list[tuple]]:
    categories = ["view", "view ", "buy", "", None]
    timestamps = [*_LANDING_TIMES, *_HISTORY_TIMESTAMPS, None]
    events = _sample_rows(
        rng,
        200,
        [1, 1, 1, 2, 3, 4, None],
        range(5),
        categories,
        [1.5, _NAN, None],
        timestamps,
    )
    customers = [(key, "n", 1, 0.0, rng.choice(categories)) for key in range(12)]
    orders = _sample_rows(
        rng,
        200,
        [*range(14), None],
        timestamps,
        categories,
        categories,
        [10.25, 3.0, None, None],
    )
    return {
        "events": events,
        "customer": customers,
        "orders": [(key, *order) for key, order in enumerate(orders)],
    }


def _generate_uploads(rng: random.Random) -> list[tuple]:
    edge_cases = {
        "athletes_empty.csv": "",
        "athletes_blank.csv": "﻿\r\n\n",
        "results_semicolons.csv": "athlete_id;year\n1;2020\n",
        "games_header_only.csv": "year,season,city",
        "notes.txt": 'a,"B,c",a\n1\n',
    }
    files = [(name, _LANDING_TIMES[0], text) for name, text in edge_cases.items()]
    for index in range(90):
        feed = rng.choice(FEEDS)
        files.append(
            (
                f"{feed.name}_{index}.csv",
                rng.choice(_LANDING_TIMES),
                _generate_csv_text(rng, feed),
            )
        )
    return files


def _generate_csv_text(rng: random.Random, feed: Feed) -> str:
    extra_columns = [
        "country",
        "club",
        "lane",
        "lane",
        "Odd.`Name",
        "load",
        " sex",
        "medal",
        "",
    ]
    header = [*feed.columns, *rng.sample(extra_columns, rng.choice([0, 1, 2, 3]))]
    rng.shuffle(header)
    header = header[rng.choice([0] * 9 + [1]) :]

    def format_field(text: str | None) -> str:
        text = (text or "").removesuffix("\\").replace('\\"', "")
        if "," in text or rng.random() < 0.3:
            return '"' + text.replace('"', '\\"') + '"'
        return text

    lines = [
        ",".join(format_field(rng.choice([name, name.upper()])) for name in header)
    ]
    for _ in range(rng.choice([0, 3, 8])):
        values = [
            rng.choice(_RAW_VALUES.get(name, _RAW_VALUES["city"]))
            for name in [*header, "surplus"]
        ]
        field_count = len(header) + rng.choice([0, 0, 0, 1, -1])
        lines += [",".join(map(format_field, values[:field_count]))] + [""] * (
            rng.random() < 0.1
        )
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "﻿", newline])
        + newline.join(lines)
        + rng.choice(["", newline])
    )
