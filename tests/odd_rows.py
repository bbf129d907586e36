"""Small synthetic tables with a high density of nulls, duplicates, ties and boundary values."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at

NAN = float("nan")
TICK = timedelta(microseconds=1)

# Timestamps cluster around a daylight saving gap, week and month boundaries, and the bundled jobs' cutoffs.
ANCHOR_TIMES = [
    at("03-10 02:00"),
    at("04-01 00:00"),
    at("04-30 00:00"),
    at("05-18 00:00"),
    at("05-25 00:00"),
]
POSITIONS = [
    (0, 0),
    (-0.0, 0),
    (90, 180),
    (-90, -180),
    (999, 0),
    (NAN, 1),
    (1, None),
    (-1e-4, -1e-4),
]
LABELS = [
    "app",
    " App ",
    "APP",
    "",
    "  ",
    "\tApp",
    "ÄPP",
    "小程序",
    'a,"b"\r\n',
    "\\N",
    None,
]
PLANS = ["casual", "annual", "Annual", "", None]
CITIES = ["Ash", "Ash", "Ash", "ash", "Birch", "", None]
AMOUNTS = [None, *map(Decimal, ("0.00", "-1.00", "2.00", "2.01", "5.00", "999999.99"))]


def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_time():
        return (
            choice(ANCHOR_TIMES)
            + rng.randint(-16, 16) * timedelta(minutes=15)
            + choice([0, 0, 0, 1, -1]) * TICK
        )

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_id(count: int):
        return maybe_null(
            choice([1, rng.randint(1, count), rng.randint(-1, count + 2)])
        )

    def random_position() -> dict:
        nearby = (52.9 + rng.uniform(-0.006, 0.006), rng.uniform(-0.006, 0.006))
        return dict(
            zip(
                ("lat", "lon"),
                choice(POSITIONS) if rng.random() < 0.3 else nearby,
                strict=True,
            )
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_trip(trip_id: int) -> dict:
        start_time = random_time()
        end_position = random_position()
        duration = choice(
            [-15, 0, 0, 15, 15, 15, 45, 24 * 60] * 4 + [7 * 24 * 60]
        ) * timedelta(minutes=1)
        return {
            "trip_id": trip_id,
            "rider_id": random_id(40),
            "bike_id": random_id(60),
            "start_station_id": random_id(12),
            "end_station_id": choice([random_id(12), random_id(12), None]),
            "started_at": maybe_null(start_time),
            "ended_at": maybe_null(
                start_time + duration + choice([0, 0, 1, -1]) * TICK
            ),
            "end_lat": end_position["lat"],
            "end_lon": end_position["lon"],
            "fare": choice(AMOUNTS),
            "channel": choice(LABELS),
            "received_at": start_time if rng.random() < 0.98 else random_time(),
        }

    def make_fault_report(report_id: int) -> dict:
        return {
            "report_id": report_id,
            "bike_id": random_id(60),
            "reported_at": maybe_null(random_time()),
            "fixed_at": maybe_null(random_time()),
            "components": maybe_null(rng.choices(LABELS, k=rng.randint(0, 4))),
            "spot": maybe_null(choice([random_position(), {}])),
            "remark": choice(LABELS),
        }

    def make_payment(payment_id: int) -> dict:
        return {
            "payment_id": payment_id,
            "trip_id": random_id(700),
            "paid_at": maybe_null(random_time()),
            "amount": choice(AMOUNTS),
            "pay_method": choice(LABELS),
            "status": choice(["ok", "ok", "ok", "OK", "failed", None]),
        }

    def make_rider_update(update_id: int) -> dict:
        change = {
            "op": choice("IUUUDd"),
            "changed_at": random_time(),
            "plan_name": choice(PLANS),
            "city": choice(CITIES),
        }
        return {"update_id": update_id, "rider_id": random_id(30) or 1, **change}

    def make_rider(rider_id: int) -> dict:
        years = [
            "1990",
            " 1988\t",
            "+1991.9",
            "-7",
            "19x4",
            ".5",
            "1e3",
            "2147483648",
            "\x011990",
            "١٩٩٠",
            "",
            None,
        ]
        account = {
            "birth_year": choice(years),
            "plan_name": choice(PLANS),
            "city": choice(CITIES),
        }
        return {
            "rider_id": rider_id,
            "referred_by": choice(
                [rider_id - 1, rider_id - 1, random_id(40), rider_id]
            ),
            **account,
        }

    def make_track(trip_id: int) -> dict:
        points = [
            maybe_null({"sec": maybe_null(rng.randint(-1, 4)), **random_position()})
            for _ in range(rng.randint(0, 8))
        ]
        return {"trip_id": trip_id, "points": maybe_null(points)}

    def make_weather_reading(reading_id: int) -> dict:
        measurements = {
            "temp_c": choice([3.0, 21.5, NAN, None]),
            "sky": choice(["clear", "rain", None]),
        }
        return {
            "reading_id": reading_id,
            "city": choice(CITIES) or "",
            "observed_at": random_time(),
            **measurements,
        }

    def make_station(station_id: int) -> dict:
        edge_case_positions = {
            1: (52.9, 0.0),
            2: (52.9, 0.0),
            3: (None, 0.0),
            4: (999.0, NAN),
        }
        lat, lon = edge_case_positions.get(station_id, (52.9 + station_id / 3e3, 1e-3))
        return {
            "station_id": station_id,
            "city": choice(CITIES),
            "district": choice(CITIES),
            "lat": lat,
            "lon": lon,
        }

    def make_bike(bike_id: int) -> dict:
        retired_on = choice([None, None, date(2024, 4, 1)])
        return {
            "bike_id": bike_id,
            "model": choice(LABELS),
            "city": choice(CITIES),
            "retired_on": retired_on,
        }

    return {
        "trips": with_duplicates([make_trip(i) for i in range(-5, 650)]),
        "payments": with_duplicates([make_payment(i) for i in range(700)]),
        "rider_updates": with_duplicates([make_rider_update(i) for i in range(300)]),
        "trip_tracks": with_duplicates([make_track(i) for i in range(100)]),
        "fault_reports": [make_fault_report(i) for i in range(150)],
        "weather_readings": [make_weather_reading(i) for i in range(70)],
        "riders": [make_rider(i) for i in range(1, 41)],
        "stations": [make_station(i) for i in range(1, 13)],
        "bikes": [make_bike(i) for i in [*range(1, 61), 100, 101, 102]],
    }
