"""Helpers for building small test inputs."""

import gzip
import json
from datetime import datetime
from pathlib import Path

from farebox.layouts import MESSAGE_SCHEMA, MONTHLY_CSV_SCHEMAS, RAW_TABLE_SCHEMAS
from tests.odd_tables import write_rows

at = datetime.fromisoformat


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed at a specific point."""


def write_csv(path: Path, lines: list[str]) -> None:
    """Write lines to a text file, gzip-compressed if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def build_csv_line(service: str, **fields: object) -> str:
    """Build one CSV line in the service's schema. Omitted fields are left empty."""
    return ",".join(str(fields.get(name, "")) for name in MONTHLY_CSV_SCHEMAS[service])


def write_monthly_file(
    directory: Path, service: str, month: str, trips: list[dict]
) -> None:
    """Write a monthly Parquet file as published, without ``row_no`` or ``file_month``. ``pickup`` is an ISO string."""
    schema = {
        name: dtype
        for name, dtype in RAW_TABLE_SCHEMAS[f"{service}_trips"].items()
        if name not in ("row_no", "file_month")
    }
    pickup_col = next(name for name in schema if name.endswith("pickup_datetime"))
    rows = [
        {**trip, pickup_col: trip["pickup"] and at(trip["pickup"])} for trip in trips
    ]
    directory.mkdir(parents=True, exist_ok=True)
    write_rows(str(directory / f"{service}_tripdata_{month}.parquet"), schema, rows)


def send_messages(topic_dir: Path, *messages: tuple) -> None:
    """Add one file of messages to a topic directory. Each message is a pickup time, a location and an optional tip."""
    topic_dir.mkdir(exist_ok=True)
    base_offset = 1000 * len(list(topic_dir.glob("*.parquet")))
    field_names = ("lpep_pickup_datetime", "PULocationID", "tip_amount")
    rows = [
        (base_offset + index, json.dumps(dict(zip(field_names, message))))
        for index, message in enumerate(messages)
    ]
    temp_path = topic_dir / "_unfinished"
    write_rows(str(temp_path), MESSAGE_SCHEMA, rows[::-1])
    temp_path.rename(topic_dir / f"{base_offset}.parquet")
