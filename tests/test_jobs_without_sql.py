"""Test jobs with no SQL equivalent against brute-force results, error bounds, input data and held-out trips."""

import json
import math
from collections import Counter

import pytest

from pannier.models import DEFAULT_CUTOFF
from pannier.models.demand import station_demand_forecast
from pannier.models.destination import destination_prediction
from pannier.reports.parking import stray_parking_hotspots
from pannier.reports.rides import approx_duration_percentiles
from pannier.reports.stations import approx_distinct_riders, station_flow_rank
from tests import brute_force, odd_rows
from tests.support import at, bag, run_sql, write_tables

STATION_TRIPS = """(
    SELECT DISTINCT * FROM trips
    WHERE start_station_id IN (SELECT station_id FROM stations) AND end_station_id IN (SELECT station_id FROM stations)
)"""


def query_rows(sql: str, tables: str) -> list[tuple]:
    return list(bag(run_sql(sql, tables)).elements())


@pytest.fixture(scope="module")
def large_tables(data_dir):
    return str(data_dir / "sf0.1")


def test_flow_rank_matches_exact_pagerank(spark, tables):
    stations = [
        station for (station,) in query_rows("SELECT station_id FROM stations", tables)
    ]
    flows = query_rows(
        f"SELECT start_station_id, end_station_id, count(*) FROM {STATION_TRIPS} GROUP BY ALL",
        tables,
    )
    departures = Counter(start for start, _, count in flows for _ in range(count))

    ranks = station_flow_rank(spark, tables).collect()

    assert bag([row[:2] for row in ranks]) == bag(
        [(station, departures[station]) for station in stations]
    )
    expected = brute_force.exact_pagerank(stations, flows) if stations else {}
    assert {row.station_id: row.score for row in ranks} == pytest.approx(
        expected, abs=1e-10
    )


def test_hotspots_match_brute_force(spark, tables):
    dense_cells = query_rows(
        """
        SELECT floor(end_lat * 1000)::INT, floor(end_lon * 1000)::INT, count(DISTINCT trip_id) AS n FROM trips
        WHERE end_station_id IS NULL AND abs(end_lat) <= 90 AND abs(end_lon) <= 180 GROUP BY ALL HAVING n >= 2
        """,
        tables,
    )
    cluster_by_cell = brute_force.cell_clusters({(y, x) for y, x, _ in dense_cells})
    trip_counts = Counter(
        cluster_by_cell[y, x] for y, x, count in dense_cells for _ in range(count)
    )
    expected = [
        (*min_cell, cell_count, trip_counts[min_cell])
        for min_cell, cell_count in Counter(cluster_by_cell.values()).items()
    ]
    assert bag(stray_parking_hotspots(spark, tables)) == bag(expected)


def assert_distinct_riders_within_bounds(spark, tables: str) -> dict:
    exact_counts = query_rows(
        """
        SELECT start_station_id, date_trunc('month', started_at)::DATE AS month, count(DISTINCT rider_id) AS n
        FROM trips WHERE rider_id IS NOT NULL AND start_station_id IS NOT NULL AND started_at IS NOT NULL
        GROUP BY CUBE (start_station_id, month) HAVING n > 0
        """,
        tables,
    )
    rows = approx_distinct_riders(spark, tables).collect()
    estimates = {row[:2]: row.riders for row in rows}
    errors = [
        (abs(estimates[station, month] - count), count)
        for station, month, count in exact_counts
    ]
    assert len(rows) == len(exact_counts)
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )
    return estimates


def test_distinct_riders_are_estimated_within_bounds(spark, tables):
    assert_distinct_riders_within_bounds(spark, tables)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(
    spark, tmp_path_factory
):
    trips = [
        {
            "trip_id": n,
            "rider_id": n % 70_001,
            "start_station_id": n % 5,
            "started_at": at(f"0{3 + n % 2}-05 10:00"),
        }
        for n in range(120_000)
    ]
    original_tables = write_tables(tmp_path_factory.mktemp("plain"), trips=trips)
    duplicated_tables = write_tables(
        tmp_path_factory.mktemp("repeated"), trips=trips[::-1] + trips[::3]
    )
    assert assert_distinct_riders_within_bounds(
        spark, original_tables
    ) == assert_distinct_riders_within_bounds(spark, duplicated_tables)


def test_approx_duration_percentiles_are_within_one_percent_rank_error(spark, tables):
    groups = query_rows(
        """
        SELECT city, started_at::DATE, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6))
        FROM (SELECT DISTINCT * FROM trips) LEFT JOIN stations ON station_id = start_station_id
        WHERE ended_at > started_at GROUP BY ALL
        """,
        tables,
    )
    rows = approx_duration_percentiles(spark, tables).collect()
    assert bag([row[:3] for row in rows]) == bag(
        [(city, day, len(durations)) for city, day, durations in groups]
    )
    durations_by_group = {(city, day): durations for city, day, durations in groups}
    for city, day, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((50, 95), estimates, strict=True):
            min_rank = max(1, (percentile - 1) * count // 100)
            max_rank = min(count, math.ceil((percentile + 1) * count / 100))
            assert (
                durations_by_group[city, day][min_rank - 1]
                <= estimate
                <= durations_by_group[city, day][max_rank - 1]
            )


def test_forecast_covers_every_station_and_hour(spark, tables):
    expected = run_sql(
        """
        SELECT station_id, hour_start, count(DISTINCT trip_id) AS actual
        FROM (SELECT station_id, TIMESTAMP '2024-05-18' + to_hours(unnest(range(336))) AS hour_start FROM stations)
        LEFT JOIN trips ON station_id = start_station_id AND hour_start = date_trunc('hour', started_at)
        GROUP BY ALL ORDER BY ALL
        """,
        tables,
    )
    forecast = (
        station_demand_forecast(spark, tables)
        .orderBy("station_id", "hour_start")
        .toArrow()
    )
    assert forecast.columns[:3] == expected.columns
    assert all(
        0 <= predicted < math.inf for predicted in forecast["predicted"].to_pylist()
    )


def test_forecast_beats_station_mean_baseline_on_held_out_hours(spark, large_tables):
    station_means_sql = """
        SELECT start_station_id, count(DISTINCT trip_id) / 1872 FROM trips WHERE started_at < '2024-05-18' GROUP BY 1
    """
    forecast = station_demand_forecast(spark, large_tables).toArrow().to_pandas()
    baseline = forecast.station_id.map(
        dict(query_rows(station_means_sql, large_tables))
    ).fillna(0)
    assert math.dist(forecast.predicted, forecast.actual) <= 0.9 * math.dist(
        baseline, forecast.actual
    )


def test_predicts_three_distinct_known_stations_per_held_out_trip(spark, tables):
    stations = {
        station for (station,) in query_rows("SELECT station_id FROM stations", tables)
    }
    held_out_trips = query_rows(
        f"SELECT trip_id, end_station_id FROM {STATION_TRIPS} WHERE started_at >= '2024-05-18'",
        tables,
    )
    rows = destination_prediction(spark, tables).collect()
    assert bag([row[:2] for row in rows]) == bag(held_out_trips)
    assert all(
        len(row.predicted) == len(stations.intersection(row.predicted)) == 3
        for row in rows
    )


def test_cold_start_with_two_stations_predicts_both(spark, tmp_path):
    trip = {
        "trip_id": 1,
        "start_station_id": 8,
        "end_station_id": 8,
        "started_at": DEFAULT_CUTOFF,
    }
    tables = write_tables(
        tmp_path, trips=[trip], stations=[{"station_id": 8}, {"station_id": 7}]
    )
    assert bag(destination_prediction(spark, tables)) == bag([(1, 8, [7, 8])])


def test_destination_prediction_beats_popularity_baseline_on_held_out_trips(
    spark, large_tables
):
    [(baseline_hits,)] = query_rows(
        f"""
        SELECT count(*) FROM {STATION_TRIPS} SEMI JOIN (
            SELECT start_station_id, end_station_id FROM {STATION_TRIPS} WHERE started_at < '2024-05-18' GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id) <= 3
        ) USING (start_station_id, end_station_id)
        WHERE started_at >= '2024-05-18'
        """,
        large_tables,
    )
    hits = (
        destination_prediction(spark, large_tables)
        .where("array_contains(predicted, end_station_id)")
        .count()
    )
    assert hits >= 1.1 * baseline_hits


def test_models_have_no_data_leakage_from_held_out_trips(spark, odd_tables, tmp_path):
    def reroute_if_held_out(trip: dict) -> dict:
        is_held_out = (
            trip["started_at"] is not None and trip["started_at"] >= DEFAULT_CUTOFF
        )
        return (
            trip | {"end_station_id": 2}
            if is_held_out and trip["end_station_id"] in range(1, 13)
            else trip
        )

    rows_by_table = odd_rows.odd_tables()
    extra_trips = [
        {"trip_id": 1000 + n, "start_station_id": 3, "started_at": DEFAULT_CUTOFF}
        for n in range(200)
    ]
    modified_tables = write_tables(
        tmp_path,
        **rows_by_table
        | {
            "trips": [
                *map(reroute_if_held_out, reversed(rows_by_table["trips"])),
                *extra_trips,
            ]
        },
    )
    for model, label_column in (
        (station_demand_forecast, "actual"),
        (destination_prediction, "end_station_id"),
    ):
        assert bag(model(spark, modified_tables).drop(label_column)) == bag(
            model(spark, odd_tables).drop(label_column)
        )
