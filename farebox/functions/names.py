"""Normalize column names that differ between services and drift between months."""

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each canonical column name to its cleaned aliases, in priority order.
COLUMN_ALIASES = {
    "pickup_datetime": ("tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    "pickup_location_id": ("pulocationid", "pu_location_id"),
    "dropoff_location_id": ("dolocationid", "do_location_id"),
}


def clean_name(name: str) -> str:
    """Trim and lowercase a name and join its words with ``_``. Camel case is not split."""
    return name.strip().translate(str.maketrans(" -", "__")).replace("__", "_").lower()


def snake_case(name: str) -> str:
    """Convert camel case to lowercase snake case, leaving all other characters unchanged."""
    parts = (
        (
            f"_{char}"
            if char.isupper() and (prev_char.islower() or prev_char.isdigit())
            else char
        )
        for prev_char, char in zip(f" {name}", name)
    )
    return "".join(parts).lower()


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append a numeric suffix if a name is empty or collides with an existing name, ignoring case."""
    reserved_names = {"", *map(str.lower, existing_names)}
    candidates = (name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1))
    return next(
        candidate for candidate in candidates if candidate.lower() not in reserved_names
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that Spark treats dots and spaces literally."""
    return f"`{name.replace('`', '``')}`"


def canonicalize_names(names: Sequence[str]) -> list[str]:
    """Clean the names, then fill in each missing canonical name by renaming its highest-priority alias."""
    cleaned_names = [clean_name(name) for name in names]
    for canonical_name, aliases in COLUMN_ALIASES.items():
        matches = [name for name in (canonical_name, *aliases) if name in cleaned_names]
        if matches:
            cleaned_names[cleaned_names.index(matches[0])] = canonical_name
    return cleaned_names


def parse_header_names(header: Column) -> Column:
    """Split a CSV header line into an array of names, applying the same rules as ``clean_name``."""
    trimmed = F.regexp_replace(header, r"(?<![^,])\s++|\s++(?![^,])", "")
    return F.split(
        F.lower(F.replace(F.translate(trimmed, " -", "__"), F.lit("__"), F.lit("_"))),
        ",",
    )


def find_header_index(header_names: Column, canonical_name: str) -> Column:
    """Return a column's zero-based index in an array of cleaned names, or null if it is absent.

    The canonical name is tried first, then its aliases in priority order.
    """
    candidates = (canonical_name, *COLUMN_ALIASES.get(canonical_name, ()))
    position = F.coalesce(
        *[F.nullifzero(F.array_position(header_names, name)) for name in candidates]
    )
    return (position - 1).cast("int")
