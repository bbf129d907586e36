"""Test hire reconstruction from synthetic lock messages."""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pannier.operators import skew
from pannier.reports.hires import hires_from_lock_messages
from tests.support import at, bag, write_tables


def run_hire_reconstruction(spark, tables_dir, messages, trips, extra_lines=()):
    """Reconstruct hires from (bike, time, kind) ``messages`` and (trip, bike, start) ``trips``."""
    lines = [
        json.dumps({"msg_id": msg_id, "bike_id": bike_id, "ts": str(ts), "kind": kind})
        for msg_id, (bike_id, ts, kind) in enumerate(messages)
    ]
    pq.write_table(
        pa.table({"line": pa.array([*lines, *extra_lines], pa.string())}),
        tables_dir / "lock_lines.parquet",
    )
    rows = [
        {"trip_id": trip_id, "bike_id": bike_id, "started_at": started_at}
        for trip_id, bike_id, started_at in trips
    ]
    return bag(hires_from_lock_messages(spark, write_tables(tables_dir, trips=rows)))


def test_hires_match_hand_computed_results(spark, tmp_path):
    first = at("03-10 02:00")
    second = at("03-10 02:30")
    third = at("03-10 03:00")
    days_later = at("03-20 00:00")
    messages = [(1, first, "unlock")] * 2 + [
        (1, second, "unlock"),
        (1, second, "lock"),
        (1, third, "unlock"),
    ]
    messages += [
        (1, at("03-10 04:00"), "Lock"),
        (1, days_later, "lock"),
        (2, first, "lock"),
    ]
    trips = [
        (8, 1, at("03-10 01:59")),
        (7, 1, at("03-10 02:01")),
        (1, 1, at("03-10 02:31:00.000001")),
    ]
    trips += [
        (2, 2, second),
        (3, 1, at("03-10 03:00:02")),
        (4, 1, at("03-10 02:59:59")),
        (5, 1, None),
    ]
    expected = [
        (1, first, second, 7),
        (1, second, None, None),
        (1, third, days_later, 4),
    ]
    assert run_hire_reconstruction(
        spark, tmp_path, messages, trips, ["", "{", '{"bike_id": 1, "kind": "unlock"}']
    ) == bag(expected)


def test_empty_input_returns_no_hires(spark, tmp_path):
    assert not run_hire_reconstruction(spark, tmp_path, [], [])


@pytest.mark.parametrize(
    "census_fraction", [0.0, 1.0], ids=["whole histories", "sliced histories"]
)
def test_hires_match_brute_force(spark, tmp_path, monkeypatch, census_fraction):
    monkeypatch.setattr(skew, "CENSUS_FRACTION", census_fraction)
    rng, bike_ids = random.Random(3), [1, 1, 1, 2, 3]
    timestamps = [
        at("03-10 01:00") + timedelta(seconds=20 * step) for step in range(400)
    ]
    messages = [
        (rng.choice(bike_ids), rng.choice(timestamps), rng.choice(["lock", "unlock"]))
        for _ in range(900)
    ]
    trips = [
        (trip_id, rng.choice([*bike_ids, None]), rng.choice(timestamps))
        for trip_id in range(200)
    ] * 2

    sorted_messages = sorted(set(messages))
    expected = []
    for (bike_id, ts, kind), next_message in zip(
        sorted_messages, [*sorted_messages[1:], (None, None, None)], strict=True
    ):
        if kind == "unlock":
            gaps = [
                (abs(started_at - ts), trip_id)
                for trip_id, trip_bike_id, started_at in trips
                if trip_bike_id == bike_id
            ]
            _, nearest_trip_id = min(
                (gap for gap in gaps if gap[0] <= timedelta(seconds=60)),
                default=(None, None),
            )
            expected.append(
                (
                    bike_id,
                    ts,
                    next_message[1] if next_message[::2] == (bike_id, "lock") else None,
                    nearest_trip_id,
                )
            )
    assert run_hire_reconstruction(spark, tmp_path, messages, trips) == bag(expected)
