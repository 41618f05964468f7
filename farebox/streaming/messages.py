"""Serialization and parsing of trip messages, each a JSON object with eight fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.parsing import parse_json_field
from farebox.functions.times import format_timestamp
from farebox.layouts import to_ddl
from farebox.operators.frames import with_pushdown_barrier
from farebox.sources.csv_lines import build_field_cast_sql

# Maps each decoded column to its source JSON field and data type.
MESSAGE_FIELDS = {
    "event_time": ("lpep_pickup_datetime", "timestamp_ntz"),
    "dropoff_datetime": ("lpep_dropoff_datetime", "timestamp_ntz"),
    "pulocationid": ("PULocationID", "bigint"),
    "dolocationid": ("DOLocationID", "bigint"),
    "passenger_count": ("passenger_count", "int"),
    "trip_distance": ("trip_distance", "double"),
    "tip_amount": ("tip_amount", "double"),
    "total_amount": ("total_amount", "double"),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_trips(trips: DataFrame) -> DataFrame:
    """Serialize each green trip to a JSON ``payload``. Null and non-finite values are written as null, never omitted."""
    source_types = {name.lower(): data_type for name, data_type in trips.dtypes}

    def encode_field(name: str, data_type: str) -> Column:
        if data_type == "timestamp_ntz":
            return format_timestamp(name)
        if source_types[name.lower()] in ("double", "float"):
            return F.when(F.abs(name) < float("inf"), F.col(name))
        return F.col(name)

    message = F.struct(
        *[
            encode_field(name, data_type).alias(name)
            for name, data_type in MESSAGE_FIELDS.values()
        ]
    )
    return trips.select(
        F.to_json(message, {"ignoreNullFields": "false"}).alias("payload")
    )


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = tuple(MESSAGE_FIELDS)
) -> DataFrame:
    """Parse ``payload`` and add ``is_object`` and the requested typed columns to a batch or streaming DataFrame.

    Fields are parsed as strings first because numbers may be quoted. A missing or invalid field becomes
    null without affecting the others. If the payload is not a complete JSON object, all fields are null.
    """
    field_specs = {name: MESSAGE_FIELDS[name] for name in columns}
    string_ddl = to_ddl({field: "string" for field, _ in field_specs.values()})
    # Spark's JSON parser ignores trailing content, so wrap the payload in an array with a sentinel. The sentinel is the
    # second and last element only if the payload is exactly one complete value. Using the payload's hash prevents spoofing.
    sentinel = F.xxhash64("payload")
    envelope = F.concat(
        F.lit("["), "payload", F.lit(',{"seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed_envelope = F.from_json(
        envelope, f"array<struct<{string_ddl}, seal string>>", _STRICT_JSON_OPTIONS
    )
    is_well_formed = (F.array_size("_envelope") == 2) & (
        F.get("_envelope", 1).seal.try_cast("bigint") == sentinel
    )
    parsed_df = with_pushdown_barrier(
        messages, "_envelope", parsed_envelope
    ).withColumn("_message", F.when(is_well_formed, F.get("_envelope", 0)))
    typed_cols = [
        parse_json_field(F.col(f"_message.{field}"), dtype).alias(name)
        for name, (field, dtype) in field_specs.items()
    ]
    decoded_df = with_pushdown_barrier(
        parsed_df,
        "_typed",
        F.struct(F.isnotnull("_message").alias("is_object"), *typed_cols),
    )
    return decoded_df.select(*messages.columns, "_typed.*")


def _build_decode_field_sql(name: str, json_field: str, data_type: str) -> str:
    text_sql = f"(message->>'{json_field}')"
    if data_type == "timestamp_ntz":
        return f"{build_field_cast_sql(text_sql, data_type)} AS {name}"
    number_sql = f"try_cast({text_sql} AS DOUBLE)"
    value_check = (
        f"isfinite({number_sql})"
        if data_type == "double"
        else f"{number_sql} = floor({number_sql})"
    )
    format_check = f"regexp_full_match({text_sql}, '[-+.0-9eE]+')"
    return f"CASE WHEN {format_check} AND {value_check} THEN try_cast({number_sql} AS {data_type}) END AS {name}"


DECODED_MESSAGES_SQL = f"""
SELECT msg_offset, message IS NOT NULL AS is_object,
       {", ".join(_build_decode_field_sql(name, *source) for name, source in MESSAGE_FIELDS.items())}
FROM (SELECT msg_offset, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS message
      FROM trip_messages)
"""
