"""Fuzz the line parsers against pure-Python reference parsers using thousands of random mutations of valid lines."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from pannier.frames import as_struct, create_small_df
from pannier.session import settings
from pannier.sources.records import (
    ALLOW_DUPLICATE_JSON_KEYS,
    parse_delimited,
    parse_json_lines,
)
from pannier.sources.tables import LOCK_MESSAGE_SCHEMA, TRIP_LINE_SCHEMA
from tests.support import bag

TRIP_LINE = "922337203685477580,214748364,-7,\\N,101,,2024-02-29 23:59:59.12345,2024-10-31 00:10:00,99999.5,app"
MESSAGE = (
    '{"msg_id": 922337203685477580, "bike_id":-3,"ts":"2024-02-29 23:59:59.5","kind":"lock","battery":1.5,'
    '"battery":214748364,"pos":{"lat":34.61009,"lon":-97},"alarms":["tilt",null],"more":[true,{"a":1e3}]}'
)


def mutate_line(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 2)):
        start = rng.randint(0, len(line))
        replacement = rng.choice(["", "", "null", *'0123456789,.-+e :"\\N{}[]\té'])
        line = line[:start] + replacement + line[start + rng.choice([0, 0, 1, 1, 5]) :]
    return line


def require_valid(value, is_valid: bool):
    if not is_valid:
        raise ValueError(value)
    return value


def require_pattern(text: str, pattern: str) -> str:
    return require_valid(text, re.fullmatch(pattern, text, re.ASCII) is not None)


def require_int_range(number: int | None, bits: int) -> int | None:
    return require_valid(
        number, number is None or -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
    )


def time(text: str) -> datetime:
    return datetime.fromisoformat(
        require_pattern(text, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?")
    )


def read_trip(line: str) -> tuple:
    def parse_int(text: str, bits: int = 64) -> int:
        return require_int_range(int(require_pattern(text, r"-?\d+")), bits)

    def parse_fare(text: str) -> Decimal:
        return Decimal(require_pattern(text, r"-?0*\d{1,6}(\.\d\d?)?"))

    parsers = [
        parse_int,
        lambda text: parse_int(text, 32),
        *[parse_int] * 4,
        time,
        time,
        parse_fare,
        str,
    ]
    fields = zip(parsers, line.split(","), strict=True)
    values = tuple(
        None if text in ("", "\\N") else parse(text) for parse, text in fields
    )
    return require_valid(values, None not in values[:2])


def read_message(line: str) -> tuple:
    def require_type(value, *allowed_types: type):
        return require_valid(value, value is None or type(value) in allowed_types)

    get_field = (require_type(json.loads(line), dict) or {}).get
    position = require_type(get_field("pos"), dict)
    alarms = require_type(get_field("alarms"), list)
    coordinates = [
        require_type((position or {}).get(key), int, float) for key in ("lat", "lon")
    ]
    values = (
        require_int_range(require_type(get_field("msg_id"), int), 64),
        require_int_range(require_type(get_field("bike_id"), int), 64),
        time(require_type(get_field("ts"), str) or ""),
        require_type(get_field("kind"), str),
        require_int_range(require_type(get_field("battery"), int), 32),
        None if position is None else coordinates,
        alarms and [require_type(alarm, str) for alarm in alarms],
    )
    return require_valid(values, None not in values[:2])


@pytest.mark.parametrize(
    ("parse", "schema", "good_line", "read"),
    [
        pytest.param(
            parse_delimited, TRIP_LINE_SCHEMA, TRIP_LINE, read_trip, id="delimited"
        ),
        pytest.param(
            parse_json_lines, LOCK_MESSAGE_SCHEMA, MESSAGE, read_message, id="json"
        ),
    ],
)
def test_parser_matches_python_reference(spark, parse, schema, good_line, read):
    rng = random.Random(1)
    nulls = [None] * len(as_struct(schema))
    lines = [mutate_line(good_line, rng) for _ in range(20_000)]

    def build_expected_row(line: str) -> tuple:
        try:
            return (line, *read(line), None)
        except ValueError:
            return (line, *nulls, line)

    input_df = create_small_df(
        spark, zip(lines, lines), "given STRING, line STRING"
    ).repartition(4)
    with settings(spark, ALLOW_DUPLICATE_JSON_KEYS):
        parsed_rows = bag(parse(input_df, schema))
    expected = bag([build_expected_row(line) for line in lines])
    assert sum(row[-1] is None for row in expected) > 1000
    assert (list(parsed_rows - expected)[:3], list(expected - parsed_rows)[:3]) == (
        [],
        [],
    )
