"""Schemas of the raw inputs, mapping column names to Spark SQL types. CSV schemas are in field order."""

from collections.abc import Mapping

from farebox.functions.names import quoted

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


# The metered taxi services, in order of precedence when both report the same trip.
TAXI_SERVICES = ("yellow", "green")

YELLOW_CSV_SCHEMA = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

GREEN_CSV_SCHEMA = {
    "vendorid": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "int",
    "congestion_surcharge": "double",
}

HIGH_VOLUME_CSV_SCHEMA = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "string",
}

FOR_HIRE_CSV_SCHEMA = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "bigint",
    "affiliated_base_number": "string",
}

MONTHLY_CSV_SCHEMAS = {
    "yellow": YELLOW_CSV_SCHEMA,
    "green": GREEN_CSV_SCHEMA,
    "fhvhv": HIGH_VOLUME_CSV_SCHEMA,
}

FILE_POSITION_SCHEMA = {"row_no": "bigint", "file_month": "date"}
CSV_LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
MESSAGE_SCHEMA = {"msg_offset": "bigint", "payload": "string"}
ZONES_SCHEMA = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
PAYMENT_TYPES_SCHEMA = {"payment_type_id": "bigint", "payment_type_name": "string"}

DELIVERED_TRIP_SCHEMA = {
    "trip_id": "bigint",
    "run_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "taxi_type": "string",
    "payment_type_id": "bigint",
}

# Schemas of the tables in a data directory, each stored as ``<name>.parquet``.
RAW_TABLE_SCHEMAS = {
    "yellow_trips": {
        **FILE_POSITION_SCHEMA,
        **YELLOW_CSV_SCHEMA,
        "airport_fee": "double",
    },
    "green_trips": {**FILE_POSITION_SCHEMA, **GREEN_CSV_SCHEMA},
    "fhvhv_trips": HIGH_VOLUME_CSV_SCHEMA,
    "trip_csv_lines": {**CSV_LINE_SCHEMA, "service": "string", "file_month": "date"},
    "fhv_csv_lines": CSV_LINE_SCHEMA,
    "trip_batches": DELIVERED_TRIP_SCHEMA,
    "load_runs": {
        "run_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
    },
    "trip_messages": MESSAGE_SCHEMA,
    "ride_pages": {"page_no": "bigint", "response": "string"},
    "book_pages": {
        "search_term": "string",
        "page_offset": "bigint",
        "response": "string",
    },
    "taxi_zones": ZONES_SCHEMA,
    "payment_lookup": PAYMENT_TYPES_SCHEMA,
}
