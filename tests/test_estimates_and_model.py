"""Test sketch-based estimates against exact results, and the duration model on held-out trips."""

import math
from collections import defaultdict

from farebox.plans import durations, estimates
from farebox.sources.tables import read_services, read_trips


def test_distinct_estimates_are_close_to_exact_counts(spark, data_dir):
    routes_by_group = defaultdict(list)
    for trip in read_services(spark, data_dir).collect():
        for month in (trip.file_month, None):
            routes_by_group[trip.service_type, month].append(
                (trip.pickup_location_id, trip.dropoff_location_id)
            )
    result = estimates.approx_distinct_routes(spark, data_dir).collect()
    assert len(result) == len(routes_by_group)
    for service, month, trip_count, *approx_counts in result:
        routes = routes_by_group[service, month]
        exact_counts = len({origin for origin, _ in routes} - {None}), len(
            {route for route in routes if None not in route}
        )
        assert trip_count == len(routes)
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(approx_counts, exact_counts)
        )


def test_distinct_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, sample_dir
):
    high_cardinality_df = spark.range(60_000).selectExpr(
        "'other' AS service_type",
        "make_date(2020, int(id % 2) + 1, 1) AS file_month",
        "id DIV 300 AS pickup_location_id",
        "id % 300 AS dropoff_location_id",
    )
    trips_df = read_services(spark, sample_dir).unionByName(
        high_cardinality_df, allowMissingColumns=True
    )
    expected_df, actual_df = (
        estimates.estimate_distinct_routes(df).drop("trip_count")
        for df in (trips_df, trips_df.union(trips_df).repartition(5))
    )
    assert set(expected_df.collect()) == set(actual_df.collect())


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    durations_by_group = defaultdict(list)
    for trip in read_services(spark, data_dir, ["yellow", "green", "fhvhv"]).collect():
        start = trip.pickup_datetime
        end = trip.dropoff_datetime
        if start and end and end > start:
            elapsed = end.replace(microsecond=0) - start.replace(microsecond=0)
            durations_by_group[trip.service_type, trip.pickup_location_id].append(
                elapsed.total_seconds()
            )
    result = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert len(result) == len(durations_by_group)
    for service, location, count, *quantiles in result:
        sorted_durations = sorted(durations_by_group[service, location])
        assert count == len(sorted_durations) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                quantile
                in sorted_durations[
                    max(0, math.floor(count * (probability - 0.005)) - 1) : math.ceil(
                        count * (probability + 0.005)
                    )
                ]
            )


def test_model_outperforms_distance_baseline_on_held_out_months(spark, sample_dir):
    held_out = {}
    test_df = read_trips(spark, sample_dir, "green").filter(
        "file_month >= '2025-01-01'"
    )
    for trip in test_df.dropna(
        subset=["pickup_datetime", "dropoff_datetime", "trip_distance"]
    ).collect():
        minutes = (trip.dropoff_datetime - trip.pickup_datetime).total_seconds() / 60
        if 0 < trip.trip_distance < 100 and 0 < minutes <= 180:
            held_out[trip.row_no] = (minutes, trip.trip_distance * 5)
    predictions = durations.trip_duration_model(spark, sample_dir).collect()
    assert {row_no: actual for row_no, actual, _ in predictions} == {
        row_no: pair[0] for row_no, pair in held_out.items()
    }
    model_error = sum(abs(predicted - actual) for _, actual, predicted in predictions)
    assert model_error <= 0.8 * sum(
        abs(baseline - actual) for actual, baseline in held_out.values()
    )


def test_saved_model_scores_edge_case_trips_without_dropoff_times(
    spark, sample_dir, odd_dir, folder
):
    durations.train_model(
        durations.filter_usable_trips(read_trips(spark, sample_dir, "green")),
        f"{folder}/model",
    )
    predictions_df = durations.score_with_model(
        read_trips(spark, odd_dir, "green").drop("dropoff_datetime"), f"{folder}/model"
    )
    assert all(
        0 < minutes <= 180
        for (minutes,) in predictions_df.select("predicted_duration").collect()
    )
