"""Tests for streaming jobs across multiple micro-batches, restarts and replayed batches."""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farebox.layouts import GREEN_CSV_SCHEMA, MESSAGE_SCHEMA, ZONES_SCHEMA
from farebox.operators.frames import conform_to_schema, create_local_df
from farebox.questions import ask
from farebox.sinks.tables import PARTITION_COLUMN
from farebox.sources.tables import table_path
from farebox.streaming import events, lateness, replay
from farebox.streaming.messages import MESSAGE_FIELDS, decode_messages, encode_trips
from farebox.streaming.revenue_mart import build_revenue_mart_job
from farebox.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from farebox.streaming.unique_trips import build_trip_dedup_job
from tests.builders import at, send_messages, write_monthly_file
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return tmp_path / "topic"


@pytest.fixture
def messages(spark, topic):
    return FolderTopic(str(topic)).stream(spark)


def publish_in_three_batches(data_dir, topic):
    """Publish the captured messages to the topic in three batches, yielding the batch index after each."""
    captured_messages = pq.read_table(table_path(data_dir, "trip_messages")).sort_by(
        "msg_offset"
    )
    batch_size = len(captured_messages) // 3 + 1
    for batch_index in range(3):
        pq.write_table(
            captured_messages.slice(batch_index * batch_size, batch_size),
            topic / f"{batch_index}.parquet",
        )
        yield batch_index


def test_event_table_stores_each_message_exactly_once_across_restarts(
    messages, topic, odd_dir, folder
):
    for _ in publish_in_three_batches(odd_dir, topic):
        events.build_event_table_job(messages, folder).drain()
    assert_matches_sql(
        events.build_event_table_job(messages, folder).drain(),
        events.STREAM_DECODE_TRIPS_SQL,
        odd_dir,
    )


def test_count_long_trips_aggregates_batches_without_persisting_offsets(
    spark, topic, odd_dir
):
    list(publish_in_three_batches(odd_dir, topic))
    for _ in range(2):
        count_df = events.count_long_trips(
            FolderTopic(str(topic), files_per_batch=1).stream(spark)
        )
        assert_matches_sql(count_df, events.STREAM_LONG_TRIP_COUNT_SQL, odd_dir)


def test_message_with_null_location_advances_watermark(messages, topic, folder):
    day = "2025-10-01"
    send_messages(
        topic,
        (f"{day} 00:05:04", None),
        (f"{day} 00:01:00", 7),
        (f"{day} 00:05:05", None),
        (f"{day} 00:04:59", 7),
    )
    assert_rows_equal(
        lateness.late_counts_job(messages, folder).drain(), [(at(day), 7, 1, 1)]
    )


def test_session_is_emitted_only_after_watermark_passes_its_end(
    messages, topic, folder
):
    day = "2025-10-01"
    send_messages(
        topic,
        (f"{day} 00:00:10", 1),
        (f"{day} 00:00:05", 1),
        (f"{day} 00:00:04", 1),
        (f"{day} 00:05:15", 2),
    )
    assert lateness.closed_sessions_job(messages, folder).drain().isEmpty()
    send_messages(topic, (f"{day} 00:05:16", 2))
    assert_rows_equal(
        lateness.closed_sessions_job(messages, folder).drain(),
        [(at(f"{day} 00:00:05"), at(f"{day} 00:05:10"), 1, 2)],
    )


def test_rejects_non_increasing_offsets_across_batches(messages, topic, folder):
    send_messages(topic, ("2025-10-01 00:00:00", 1))
    lateness.late_counts_job(messages, folder).drain()
    (topic / "again.parquet").write_bytes((topic / "0.parquet").read_bytes())
    with pytest.raises(
        StreamingQueryException, match="Offset 0 arrived after offset 0"
    ):
        lateness.late_counts_job(messages, folder).drain()


def test_null_and_nan_are_encoded_as_null(spark):
    trip_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2020-03-08 02:30:00.5' AS lpep_pickup_datetime, 'NaN' AS tip_amount"
    )
    message = json.loads(
        encode_trips(conform_to_schema(trip_df, GREEN_CSV_SCHEMA)).first().payload
    )
    assert message == {name: None for name, _ in MESSAGE_FIELDS.values()} | {
        "lpep_pickup_datetime": "2020-03-08 02:30:00"
    }


def test_published_messages_decode_to_source_trips(spark, data_dir):
    assert_matches_sql(
        replay.stream_publish_trips(spark, data_dir).drop("payload"),
        replay.PUBLISHED_FIELDS_SQL,
        data_dir,
    )


def test_offsets_increase_across_publish_calls(spark, topic):
    folder_topic = open_topic(str(topic))
    for payload in ("first", "second"):
        folder_topic.publish(spark.range(3).selectExpr(f"'{payload}' AS payload"))
    assert [
        row.payload for row in folder_topic.read(spark).orderBy("msg_offset").collect()
    ] == ["first"] * 3 + ["second"] * 3


def test_parses_kafka_uris_and_records(spark):
    assert open_topic("kafka://one:9092,two:9092/trips") == KafkaTopic(
        "one:9092,two:9092", "trips"
    )
    schema = {"partition": "int", "offset": "bigint", "value": "binary"}
    records_df = create_local_df(spark, [(0, 4, "ü".encode()), (1, 4, None)], schema)
    assert_rows_equal(from_kafka_records(records_df), [(4, "ü", 0), (4, None, 1)])


def test_late_counts_job_rejects_multiple_topic_partitions(messages, topic, folder):
    send_messages(topic, ("2025-10-01 00:00:00", 1), ("2025-10-01 00:00:01", 1))
    multi_partition_df = messages.selectExpr("*", "msg_offset AS msg_partition")
    with pytest.raises(StreamingQueryException, match="single partition"):
        lateness.late_counts_job(multi_partition_df, folder).drain()


def test_revenue_mart_ingests_each_file_once_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    landing_dirs = {service: tmp_path / service for service in ("yellow", "green")}
    zones_df = create_local_df(spark, [(1, "Isle", "Quay", None)], ZONES_SCHEMA)

    def write_landing_file(service, month, *pickups):
        trips = [
            {"pickup": pickup, "pulocationid": location_id, "total_amount": 0.1}
            for pickup, location_id in pickups
        ]
        write_monthly_file(landing_dirs[service], service, month, trips)

    def update_mart():
        return build_revenue_mart_job(
            {name: str(path) for name, path in landing_dirs.items()},
            zones_df,
            str(tmp_path),
        ).drain()

    write_landing_file("yellow", "2020-01", ("2020-01-05", None), (None, 1))
    write_landing_file("green", "2020-02", ("2020-02-05", 1))
    update_mart()
    february_files = list(
        tmp_path.glob(f"table/{PARTITION_COLUMN}=2020-02-01/*.parquet")
    )
    write_landing_file("yellow", "2020-03", ("2020-01-31", None), ("2020-01-31", None))
    update_mart()
    expected = [
        ("yellow", date(2020, 1, 1), None, None, None, 0.3, 3, date(2020, 3, 1)),
        ("green", date(2020, 2, 1), 1, "Quay", "Isle", 0.1, 1, date(2020, 2, 1)),
    ]
    assert_rows_equal(update_mart(), expected)
    assert february_files and all(file.exists() for file in february_files)


def test_ingests_new_file_with_old_modification_time(messages, topic, folder):
    send_messages(topic, ("2025-10-01 00:00:00", 1))
    events.build_event_table_job(messages, folder).drain()
    send_messages(topic, ("2025-10-01 00:00:01", 1))
    os.utime(topic / "1000.parquet", (86_400, 86_400))
    assert events.build_event_table_job(messages, folder).drain().count() == 2


def test_decode_messages_requires_single_well_formed_json_object(spark):
    invalid_payloads = [
        '{},"x":1',
        '{},"closed":true} junk',
        '1,"message":{}',
        '{},{"seal":0}]',
    ]
    invalid_payloads += ["{},{}", "{}]", "[{}]", "null", ""]
    location_cases = {
        '"9007199254740993.0"': 2**53 + 1,
        '"9007199254740993.5"': None,
        "1e18": 10**18,
        "1e19": None,
    }
    valid_payloads = {
        f' {{"seal": {{}}, "PULocationID": {raw_id}}} ': parsed_id
        for raw_id, parsed_id in location_cases.items()
    }
    decoded_df = decode_messages(
        create_local_df(
            spark, [*enumerate([*invalid_payloads, *valid_payloads])], MESSAGE_SCHEMA
        )
    )
    expected = [(payload, False, None) for payload in invalid_payloads] + [
        (payload, True, n) for payload, n in valid_payloads.items()
    ]
    assert_rows_equal(
        decoded_df.select("payload", "is_object", "pulocationid"), expected
    )


def test_deduplicates_trips_regardless_of_lateness(messages, topic, folder):
    first_pickup = "2025-10-01 00:00:00"
    later_pickup = "2025-12-01 00:00:00"
    send_messages(
        topic,
        (first_pickup, 1, 2),
        (first_pickup, "1.0", "2.00"),
        (first_pickup, None),
        (later_pickup, 1),
        ("never", 1),
    )
    build_trip_dedup_job(messages, folder).drain()
    send_messages(
        topic, (first_pickup, 1.0, 2), (first_pickup, "unfit"), (first_pickup, 1, 3)
    )
    trips_df = (
        build_trip_dedup_job(messages, folder)
        .drain()
        .select("msg_offset", "pulocationid", "tip_amount")
    )
    assert_rows_equal(
        trips_df, [(0, 1, 2.0), (2, None, None), (3, 1, None), (1002, 1, 3.0)]
    )
