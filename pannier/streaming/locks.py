"""Streaming job for JSON bike lock messages, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from pannier.functions.geo import is_valid_position
from pannier.operators.merge import KeyedTable, assign_id_segments
from pannier.session import settings
from pannier.sources.records import (
    ALLOW_DUPLICATE_JSON_KEYS,
    LINE_SCHEMA,
    filter_valid_records,
    parse_json_lines,
)
from pannier.sources.tables import LOCK_MESSAGE_SCHEMA
from pannier.streaming.inbox import Inbox


def bike_state_table(name: str) -> KeyedTable:
    """Return the bike state table. A bike's ``messages_seen`` only increases, so its max row is the latest."""
    return KeyedTable(name, ("bike_id",), assign_id_segments("bike_id"))


def last_known_state(messages: DataFrame) -> DataFrame:
    """Return each bike's latest message time, latest known battery level, and latest valid position with its time.

    Messages are ordered by event time, so a late-arriving message never overwrites a newer value.
    """
    lat, lon = col("pos.lat"), col("pos.lon")
    message = struct("ts", "msg_id", "battery", lat.alias("lat"), lon.alias("lon"))
    return (
        messages.groupBy("bike_id")
        .agg(
            count("*").alias("messages_seen"),
            F.max("ts").alias("last_ts"),
            F.max(when(col("battery").isNotNull(), message)).alias("charge"),
            F.max(when(is_valid_position(lat, lon), message)).alias("fix"),
        )
        .withColumn("position_ts", col("fix.ts"))
        .select(
            "bike_id",
            "messages_seen",
            "last_ts",
            "charge.battery",
            "fix.lat",
            "fix.lon",
            "position_ts",
        )
    )


def stream_bike_last_state(
    spark: SparkSession, inbox: Inbox, table: str
) -> StreamingQuery:
    """Start a query that upserts each bike's ``last_known_state`` into ``table``, skipping invalid lines."""
    with settings(spark, ALLOW_DUPLICATE_JSON_KEYS):
        messages = filter_valid_records(
            parse_json_lines(
                inbox.read(spark, LINE_SCHEMA, "text"), LOCK_MESSAGE_SCHEMA
            )
        )
        return inbox.merge_into(last_known_state(messages), bike_state_table(table))
