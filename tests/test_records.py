"""Test the strict line parsers. All malformed lines are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from pannier.frames import create_small_df
from pannier.functions.sql import FIELD_PARSERS, temporary_functions
from pannier.session import settings
from pannier.sources.records import (
    ALLOW_DUPLICATE_JSON_KEYS,
    filter_valid_records,
    parse_delimited,
    parse_json_lines,
)
from pannier.sources.tables import LOCK_MESSAGE_SCHEMA
from tests.support import at, bag, physical_plan

GOOD_FIELDS = {
    "int": {"7": 7, "-0": 0, "0" * 30 + "12": 12, "-2147483648": -(2**31)},
    "bigint": {"9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63)},
    "money": {
        "3": Decimal(3),
        "-0.5": Decimal("-0.5"),
        "0" * 50 + "999999.99": Decimal("999999.99"),
    },
    "time": {
        "2024-02-29 23:59:59": at("02-29 23:59:59"),
        "2024-03-10 02:30:00.5": at("03-10 02:30:00.500"),
        "2024-06-01 00:00:00.000001": at("06-01 00:00:00.000001"),
    },
    "text": {
        " padded ": " padded ",
        '"quoted"': '"quoted"',
        "NULL": "NULL",
        "\\n": "\\n",
        "小程序🚲": "小程序🚲",
    },
}
BAD_FIELDS = {
    "int": [" 7", "7 ", "+7", "7.0", "1e3", "2147483648", "٧", "7\u2028", "-", "NULL"],
    "bigint": ["9223372036854775808", "0x10", "7L"],
    "money": ["1.234", "1.", ".5", "1000000", "1e2", "NaN"],
    "time": [
        "2024-06-31 10:00:00",
        "2023-02-29 10:00:00",
        "2024-06-01 24:00:00",
        "2024-06-01 23:59:60",
        "2024-06-01T10:00:00",
        "2024-06-01",
        "2024-6-1 10:00:00",
        "2024-06-01 10:00:00.",
        "2024-06-01 10:00:00.1234567",
        "2024-06-01 10:00:00Z",
        "0000-01-01 00:00:00",
    ],
    "text": [],
}
TYPES = {
    "int": "INT",
    "bigint": "BIGINT",
    "money": "DECIMAL(8,2)",
    "time": "TIMESTAMP_NTZ",
    "text": "STRING",
}


def make_lines_df(spark, lines):
    return create_small_df(
        spark, [(line,) for line in lines], "line STRING"
    ).repartition(2)


@pytest.mark.parametrize("kind", TYPES)
def test_parse_delimited_validates_field_format_by_type(spark, kind):
    valid_fields = {"": None, "\\N": None, **GOOD_FIELDS[kind]}
    lines_df = make_lines_df(
        spark, [f"1,{text}" for text in [*valid_fields, *BAD_FIELDS[kind]]]
    )

    parsed_df = parse_delimited(lines_df, f"id INT, value {TYPES[kind]}")

    valid_rows = [(1, value, None) for value in valid_fields.values()]
    assert bag(parsed_df) == bag(
        valid_rows + [(None, None, f"1,{text}") for text in BAD_FIELDS[kind]]
    )


@pytest.mark.parametrize("kind", TYPES)
def test_sql_field_parsers_match_delimited_parser(spark, kind):
    expected = GOOD_FIELDS[kind] | dict.fromkeys(["", "\\N", None, *BAD_FIELDS[kind]])
    with temporary_functions(spark, *FIELD_PARSERS):
        assert bag(
            make_lines_df(spark, expected).selectExpr("line", f"{kind}_field(line)")
        ) == bag(list(expected.items()))


def test_parse_delimited_enforces_field_count_and_not_null(spark):
    lines_df = make_lines_df(
        spark,
        [
            "1|a",
            "2|b\r",
            "3|\r",
            "",
            "\r",
            " ",
            "4",
            "5|a|",
            "|a",
            "\\N|a\r",
            '6|"a|b"',
        ],
    )

    parsed_df = parse_delimited(lines_df, "id INT NOT NULL, name STRING", sep="|")

    corrupt_rows = [
        (None, None, text) for text in (" ", "4", "5|a|", "|a", "\\N|a", '6|"a|b"')
    ]
    assert bag(parsed_df) == bag(
        [(1, "a", None), (2, "b", None), (3, None, None), *corrupt_rows]
    )


def make_message(extra_fields: str = "") -> str:
    return '{"msg_id":1,"bike_id":2,"ts":"2024-05-27 10:00:00.25"' + extra_fields + "}"


def test_valid_messages_keep_their_values(spark):
    cases = {
        make_message(): (None, None, None, None),
        " \t"
        + make_message(',"Battery":"x","extra":{"a":1,"a":[]}')
        + " \r": (None, None, None, None),
        make_message(',"kind":null,"battery":null,"pos":null,"alarms":null'): (
            None,
            None,
            None,
            None,
        ),
        make_message(',"kind":"","battery":-0,"pos":{},"alarms":[]'): (
            "",
            0,
            (None, None),
            [],
        ),
        make_message(',"kind":"\\\\N\\u00e9","alarms":["b",null,"","b"]'): (
            "\\Né",
            None,
            None,
            ["b", None, "", "b"],
        ),
        make_message(',"pos":{"lon":1e2,"lat":34,"alt":"x"}'): (
            None,
            None,
            (34.0, 100.0),
            None,
        ),
        make_message(',"pos":{"lat":0.30000000000000004,"lon":-97.54399}'): (
            None,
            None,
            (0.1 + 0.2, -97.54399),
            None,
        ),
        make_message(
            ',"battery":"low","battery":5,"pos":7,"pos":{"lat":"x","lat":1}'
        ): (None, 5, (1.0, None), None),
        make_message(',"battery":5,"battery":null'): (None, None, None, None),
    }
    with settings(spark, ALLOW_DUPLICATE_JSON_KEYS):
        parsed_rows = bag(
            parse_json_lines(make_lines_df(spark, cases), LOCK_MESSAGE_SCHEMA)
        )
    assert parsed_rows == bag(
        [
            (1, 2, at("05-27 10:00:00.250"), *optional_values, None)
            for optional_values in cases.values()
        ]
    )


def test_invalid_messages_are_kept_as_corrupt_records(spark):
    invalid_fields = """
        "kind":5  "kind":true  "kind":{}  "battery":"5"  "battery":5.0  "battery":2147483648  "battery":""
        "pos":[1,2]  "pos":"{}"  "pos":{"lat":"1"}  "pos":{"lat":NaN}  "pos":{"lon":true}  "alarms":"tilt"
        "alarms":[1]  "alarms":[["a"]]  "alarms":{}  "msg_id":null  "msg_id":9223372036854775808  "bike_id":1e3
        "ts":"2024-05-27"  "ts":1716800000  "ts":""  'kind':'lock'  kind:1  "battery":05  "battery":5,
    """.split()
    invalid_documents = [
        " ",
        "null",
        "5",
        "{}",
        "gateway restarted",
        make_message()[:-1],
        f"[{make_message()}]",
    ]
    trailing_content_lines = [
        make_message() + suffix
        for suffix in (" x", ",", "]", "}", ",1]", make_message(), "," + make_message())
    ]
    lines = (
        [make_message("," + field) for field in invalid_fields]
        + invalid_documents
        + trailing_content_lines
    )
    with settings(spark, ALLOW_DUPLICATE_JSON_KEYS):
        parsed_rows = bag(
            parse_json_lines(
                make_lines_df(spark, [*lines, "", "\r"]), LOCK_MESSAGE_SCHEMA
            )
        )
    assert parsed_rows == bag([(None,) * 7 + (line,) for line in lines])


def test_filter_valid_records_parses_each_line_once(spark):
    lines_df = spark.range(3).select(
        when(col("id") > 0, make_message()).otherwise("cut {").alias("line")
    )
    messages_df = filter_valid_records(parse_json_lines(lines_df, LOCK_MESSAGE_SCHEMA))
    assert physical_plan(messages_df).count("parseJson") == 1
    assert messages_df.count() == 2
