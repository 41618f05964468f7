"""Generate a small dataset of edge cases. All values, valid or malformed, are synthetic.

Values are sampled from short lists, so nulls, ties, duplicates and boundary timestamps occur in every combination.
"""

import json
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from farebox.layouts import (
    FOR_HIRE_CSV_SCHEMA,
    MONTHLY_CSV_SCHEMAS,
    RAW_TABLE_SCHEMAS,
    Schema,
)
from farebox.sources.tables import table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The jobs' period boundaries, the hours that daylight saving skips and repeats, and out-of-range timestamps.
_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2018-12-31 23:59:59.999999",
        "2019-01-01",
        "2019-11-03 01:30",
        "2019-12-31 23:59:59",
        "2020-01-01",
        "2020-03-08 01:59:59.9",
        "2020-03-08 02:30",
        "2020-12-31 23:59:59",
        "2021-01-01",
        "2022-01-01",
        "2022-01-31 23:59:59",
        "2022-02-01",
        "2022-03-01",
        "2024-03-01",
        "2024-03-10 02:15",
        "2024-03-15",
        "2025-11-29 23:59:59",
        "2025-11-30",
        "2041-06-01 12:00",
    )
]
_DURATIONS = [timedelta(seconds=seconds) for seconds in (0, 0.2, 1, 3600, -60, 400_000)]
_FILE_MONTHS = [
    date(*month, 1)
    for month in (
        (2018, 12),
        (2019, 1),
        (2020, 3),
        (2022, 1),
        (2022, 2),
        (2024, 3),
        (2025, 12),
    )
]
_VALUES_BY_TYPE = {
    "int": [None, 0, 1, 2, -9],
    "bigint": [None, 1, 2, 3, 4, 5, 12, 23],
    "double": [None, 0.0, -0.0, 0.1, 0.2, 0.3, 1.0, -7.5, 0.125, 99.99, 100.0],
    "string": [None, "", " ", "N", "n", "Y "],
}
_DISPATCH_BASES = [
    None,
    "",
    "B",
    "B00021",
    "b00003",
    "B 65536 ",
    "B-7",
    "\n12",
    "B12\n",
    "📘14",
    "B" + "9" * 18,
    "B" + "1" * 19,
    "B٣",
]
_VALID_CSV_FIELDS = {
    "int": ["", "1", "-2", "007"],
    "bigint": ["", "1", "12", "23", "3"],
    "double": ["", "7", "7.0", "7.00", ".50", "-2.5", "10000000", "0.0001", "0", "70"],
    "string": ["", " ", "N", '"Y', "b1 "],
    "timestamp_ntz": ["", "2020-03-08 02:30:00", "2021-01-31 23:59:59"],
}
_MALFORMED_CSV_FIELDS = [
    " 1",
    "+1",
    "1e3",
    "1d",
    "NaN",
    "-",
    ".",
    "1.5x",
    "١",
    "2021-02-30 00:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01",
]


def write_edge_case_tables(data_dir: str) -> None:
    """Write every raw table into ``data_dir``."""
    rng = random.Random(7)
    tables = {
        "yellow_trips": _generate_taxi_trips(rng, "yellow_trips"),
        "green_trips": _generate_taxi_trips(rng, "green_trips"),
        "fhvhv_trips": _generate_high_volume_trips(rng),
        "trip_csv_lines": _generate_monthly_lines(rng),
        "fhv_csv_lines": _generate_for_hire_lines(rng),
        "trip_batches": _generate_trip_batches(rng),
        "load_runs": _generate_load_runs(),
        "trip_messages": _generate_messages(rng),
        "ride_pages": _generate_ride_pages(rng),
        "book_pages": _generate_book_page_rows(rng),
        "taxi_zones": _build_zone_rows(),
        "payment_lookup": [(1, "Credit"), (2, None), (3, "unknown"), (4, "Credit")],
    }
    for name, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        write_rows(table_path(data_dir, name), RAW_TABLE_SCHEMAS[name], rows)


def write_rows(path: str, schema: Schema, rows: list) -> None:
    """Write rows to a single Parquet file. Each row is a tuple, or a dict that may omit columns."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def _generate_journey(rng: random.Random) -> tuple:
    pickup = rng.choice(_TIMES)
    dropoff = pickup + rng.choice(_DURATIONS)
    times = rng.choice([(pickup, dropoff)] * 8 + [(None, dropoff), (pickup, None)])
    return (
        *times,
        rng.choice(_VALUES_BY_TYPE["bigint"]),
        rng.choice(_VALUES_BY_TYPE["bigint"]),
    )


def _generate_taxi_trips(rng: random.Random, table_name: str) -> Iterator[dict]:
    schema = RAW_TABLE_SCHEMAS[table_name]
    journey_columns = [
        name for name in schema if name.endswith(("_datetime", "locationid"))
    ]
    # Both services sample from the same journeys, so that some trips are duplicated across services.
    journeys = [_generate_journey(random.Random(seed)) for seed in range(150)]
    for index in range(600):
        trip = {
            name: rng.choice(_VALUES_BY_TYPE.get(data_type, [None]))
            for name, data_type in schema.items()
        }
        trip.update(zip(journey_columns, rng.choice(journeys)))
        yield trip | {"row_no": index**3 - 1000, "file_month": rng.choice(_FILE_MONTHS)}


def _generate_high_volume_trips(rng: random.Random) -> list[tuple]:
    licenses = [None, "HV0003", "HV0003", "hv0003", "HV0003 "]
    trips = [
        (
            rng.choice(licenses),
            rng.choice(_DISPATCH_BASES),
            *_generate_journey(rng),
            None,
        )
        for _ in range(200)
    ]
    return trips + trips[:40]


def _generate_csv_line(rng: random.Random, schema: Schema, damaged: bool) -> str:
    fields = [rng.choice(_VALID_CSV_FIELDS[data_type]) for data_type in schema.values()]
    if damaged:
        non_string_indexes = [
            index
            for index, data_type in enumerate(schema.values())
            if data_type != "string"
        ]
        malformed = fields.copy()
        malformed[rng.choice(non_string_indexes)] = rng.choice(_MALFORMED_CSV_FIELDS)
        fields = rng.choice(
            [
                malformed,
                malformed,
                malformed,
                fields[:-1],
                [*fields, ""],
                [*fields, "x", "y"],
                [],
            ]
        )
    return ",".join(fields)


def _generate_monthly_lines(rng: random.Random) -> Iterator[tuple]:
    header_variants = [
        {},
        {
            "pulocationid": "PU Location-ID",
            "trip_distance": " Trip-Distance ",
            "total_amount": "Total  Amount",
        },
        {
            "vendorid": "PICKUP_DATETIME",
            "extra": "fare_amount",
            "mta_tax": "pu_location_id",
        },
        {
            "lpep_pickup_datetime": "Meter Start",
            "fare_amount": "FareAmount",
            "total_amount": "total___amount",
        },
    ]
    for service, schema in MONTHLY_CSV_SCHEMAS.items():
        line_pool = [_generate_csv_line(rng, schema, damaged=False) for _ in range(60)]
        for file_no in range(12):
            month = (
                date(2020, 12, 1),
                date(2021, 1, 1),
                date(2021, 7, 1),
                date(2021, 8, 1),
            )[file_no // 3]
            header = ",".join(
                header_variants[file_no % 4].get(name, name) for name in schema
            )
            valid_lines = rng.choices(line_pool, k=0 if file_no == 4 else 15)
            bad_lines = [
                _generate_csv_line(rng, schema, damaged=True)
                for _ in range(20 if file_no % 5 == 0 else 0)
            ]
            for line_no, line in enumerate([header, *valid_lines, *bad_lines], start=1):
                yield f"{service}_tripdata_{month:%Y-%m}_{file_no:02}.csv", line_no, line, service, month


def _generate_for_hire_lines(rng: random.Random) -> Iterator[tuple]:
    header = ",".join(FOR_HIRE_CSV_SCHEMA)
    for name, num_valid, num_bad in (
        ("header_only", 0, 0),
        ("clean", 30, 0),
        ("at_budget", 30, 100),
        ("beyond", 30, 101),
    ):
        lines = [
            _generate_csv_line(rng, FOR_HIRE_CSV_SCHEMA, damaged=False)
            for _ in range(num_valid)
        ]
        lines += [
            rng.choice(
                [header, _generate_csv_line(rng, FOR_HIRE_CSV_SCHEMA, damaged=True)]
            )
            for _ in range(num_bad)
        ]
        for line_no, line in enumerate([header, *lines], start=1):
            yield f"{name}.csv", line_no, line


def _half_day_timestamp(number: int) -> datetime:
    return datetime(2021, 12, 31) + number * timedelta(hours=12)


def _generate_load_runs() -> list[tuple]:
    """Return the load runs. Run 3 has no rows, run 5 has an empty window, and run 9 has rows but is not listed."""
    windows = {1: (0, 10), 2: (3, 7), 3: (7, 10), 4: (4, 5), 5: (2, 2)}
    return [
        (run_id, _half_day_timestamp(start), _half_day_timestamp(end))
        for run_id, (start, end) in windows.items()
    ]


def _generate_trip_batches(rng: random.Random) -> list[tuple]:
    times = [None, *map(_half_day_timestamp, range(11))]
    column_choices = [
        range(90),
        [1, 2, 4, 5, 9],
        times,
        times[:3],
        [None, 1],
        [None, 0.1, 0.2],
        [None, "green", "Green"],
        [None, 1, 2, 7],
    ]
    trips = [tuple(map(rng.choice, column_choices)) for _ in range(250)]
    return trips + trips[:60]


def _generate_messages(rng: random.Random) -> Iterator[tuple]:
    malformed = [
        None,
        "",
        "ping",
        "null",
        "7",
        "[]",
        "{}",
        '[{"tip_amount": 1}]',
        "{'tip_amount': 1}",
        '{"tip_amount": 1',
    ]
    malformed += [
        '{"trip_distance": 9} x',
        '{"trip_distance": 9}}',
        '{"trip_distance": 9}{}',
        '{"Trip_Distance": 9}',
    ]
    field_values = [
        None,
        1,
        1,
        2,
        2,
        "1",
        1.0,
        "2.0",
        1.5,
        5,
        5.01,
        "1e1",
        "NaN",
        "1d",
        "",
        True,
        [1],
        {"a": 1},
        1e30,
    ]
    clock = datetime(2024, 2, 29, 21)
    for index in range(500):
        clock += timedelta(seconds=rng.choice([0, 1, 5, 6, 60, 299, 300, 301]))
        if index == 250:
            clock = datetime(2024, 3, 10, 1)
        event_time = str(
            clock
            - timedelta(seconds=rng.choice([0] * 8 + [5, 6, 300, 305, 5000, 900_000]))
        )
        pickup = rng.choice(
            [event_time] * 20
            + [
                None,
                "",
                event_time + ".0",
                event_time.replace(" ", "T"),
                "2024-02-30 00:00:00",
                5,
            ]
        )
        message = {
            "lpep_pickup_datetime": pickup,
            "lpep_dropoff_datetime": event_time,
            "note": '},"closed":true}',
        }
        for name in (
            "PULocationID",
            "DOLocationID",
            "passenger_count",
            "trip_distance",
            "tip_amount",
        ):
            message[name] = rng.choice(field_values)
        yield index**2, (
            malformed[index // 9]
            if index % 9 == 0 and index < 9 * len(malformed)
            else json.dumps(message)
        )


def _sample_fields(rng: random.Random, choices: dict[str, list]) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.8
    }


def _generate_ride_pages(rng: random.Random) -> Iterator[tuple]:
    times = [
        None,
        "unknown",
        "2009-03-08 02:30:00",
        "2009-06-31 00:00:00",
        "2009-06-01 00:00:00",
    ]
    fields = {
        "trip_pickup_date_time": times,
        "trip_dropoff_date_time": times,
        "payment_type": [None, "Credit", "CREDIT", "Credit "],
        "fare_amount": [None, 3, 2.5],
        "tip_amount": [None, 0.1, 0.2],
        "remark": ["[]", [{}]],
    }
    valid_pages = [
        json.dumps([_sample_fields(rng, fields) for _ in range(size)])
        for size in (30, 2, 30, 5)
    ]
    malformed_pages = ["Bad Gateway", valid_pages[0][:-9], '{"tip_amount": 1}']
    responses = [
        *valid_pages[:2],
        *malformed_pages,
        '[{"tip_amount": "1.5"}, 7, null]',
        valid_pages[2],
        " [ ]\n",
        valid_pages[3],
        "[]",
    ]
    yield from zip(range(-3, 100, 3), responses)


def _generate_book_page_rows(rng: random.Random) -> Iterator[tuple]:
    def sample_lists(*items: object) -> list:
        return [None, [], *[rng.choices(items, k=rng.randint(1, 4)) for _ in range(20)]]

    language_codes = sample_lists(None, "eng", "ENG", "ger", "pol", *"abcdefghij")
    editions = [
        _sample_fields(
            rng, {"key": [None, "e1", "e2", "E2"], "language": language_codes}
        )
        for _ in range(12)
    ]
    fields = {
        "key": [None, "w1", "w2", "W2"],
        "title": [None, "", " ", "12", 'Say "ü" \\ 📘'],
        "first_publish_year": [None, 0, 1996, 1997, 2025, 2026],
        "author_name": sample_lists(
            None, "Zoë", "Zoë", "zoë", " Zoë", "ｚ", "📘", "null", *"ABCDEFGHIJKLM"
        ),
        "language": language_codes,
        "editions": [
            None,
            {},
            *[{"numFound": 3, "docs": docs} for docs in sample_lists(None, *editions)],
        ],
        "rating": [
            {"average": 3, "verified": True},
            {"average": 3.5, "verified": None},
        ],
        "subject": [[], [None]],
    }

    def build_page(num_found: object, size: int = 20) -> str:
        return json.dumps(
            {
                "numFound": num_found,
                "docs": [_sample_fields(rng, fields) for _ in range(size)],
            }
        )

    responses_by_term = {
        "whole": [build_page(201), build_page(0), build_page(201, 1), build_page(999)],
        "exact": [build_page(100), build_page(100)],
        "no hits": [build_page(0)],
        "no total": [build_page(None)],
        "cut first page": [build_page(300)[:-3], build_page(300)],
        "cut second page": [build_page(300), build_page(300)[:-3], build_page(300)],
        "rare list": [
            '{"numFound": 1, "docs": [{"awards": {"shortList": [{"yearWon": 2001, "jury": ["A"]}]}}]}'
        ],
    }
    yield "no first page", 100, build_page(500)
    for term, responses in responses_by_term.items():
        yield from (
            (term, 100 * page_index, response)
            for page_index, response in enumerate(responses)
        )


def _build_zone_rows() -> list[tuple]:
    return [
        (1, "NA", "Quay", "N/A"),
        (2, None, "Quay", ""),
        (3, " Isle ", "quay", None),
        (4, 'The "Old", Town\\', None, "two\nlines"),
        (12, "Isle", "Ülm / 📘", "Core"),
        (77, "Isle", "No Trips", "Core"),
    ]
