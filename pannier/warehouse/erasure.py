"""Erase the personal data of riders who closed their accounts, keeping anonymized trips for aggregation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from pannier.frames import create_small_df
from pannier.operators.lookup import lookup
from pannier.operators.merge import get_max_row_per_key
from pannier.sources.stores import WarehouseTable, WriteRefused
from pannier.workspace import materialize

PERSONAL_TABLES = ("riders", "rider_updates", "trips", "trip_tracks")

# Trip columns that contain personally identifiable information (PII).
PERSONAL_TRIP_COLUMNS = ("rider_id", "end_lat", "end_lon")

_REPORT_SCHEMA = "table_name STRING, rows_removed BIGINT, rows_changed BIGINT, rows_left BIGINT, ids_left BIGINT"


def erase_closed_accounts(spark: SparkSession, database: str) -> DataFrame:
    """Erase every rider whose latest update is a delete from the database's tables.

    Deletes their rows from ``riders``, ``rider_updates`` and ``trip_tracks``, and sets referrals to them to null,
    along with the rider ID and end position of their trips. A modified table's old files are purged, and a table with
    nothing to erase isn't rewritten. External tables are rejected, since their old files would remain.

    Each table is updated before the one that identifies its rows to erase, so a rerun completes an interrupted run.
    Returns one row per ``table_name`` with ``rows_removed``, ``rows_changed`` and the post-erasure ``rows_left``
    and ``ids_left`` (distinct riders, or distinct trips for ``trip_tracks``).
    """
    riders, updates, trips, tracks = (
        _get_table_for_erasure(spark, f"{database}.{name}") for name in PERSONAL_TABLES
    )
    latest = get_max_row_per_key(
        updates.read(spark).select("rider_id", "changed_at", "update_id", "op"),
        ["rider_id"],
    )
    closed_ids = materialize(latest.where("op = 'D'").select("rider_id"))
    affected_trips = lookup(
        trips.read(spark).select("rider_id", "trip_id"), closed_ids, "rider_id", "inner"
    )
    affected_trips = materialize(affected_trips.select("trip_id").distinct())
    report = [
        _erase_from_table(spark, tracks, "trip_id", remove=affected_trips),
        _erase_from_table(
            spark, trips, "rider_id", blank=closed_ids, columns=PERSONAL_TRIP_COLUMNS
        ),
        _erase_from_table(
            spark,
            riders,
            "rider_id",
            remove=closed_ids,
            blank=closed_ids.toDF("referred_by"),
            columns=["referred_by"],
        ),
        _erase_from_table(spark, updates, "rider_id", remove=closed_ids),
    ]
    return create_small_df(spark, report, _REPORT_SCHEMA)


def _get_table_for_erasure(spark: SparkSession, name: str) -> WarehouseTable:
    if spark.catalog.getTable(name).tableType != "MANAGED":
        raise WriteRefused(
            f"{name} is not a managed table, so the erased values would stay in its old files."
        )
    return replace(WarehouseTable.as_stored(spark, name), purge=True)


def _erase_from_table(
    spark: SparkSession,
    table: WarehouseTable,
    key: str,
    remove: DataFrame | None = None,
    blank: DataFrame | None = None,
    columns: Sequence[str] = (),
) -> tuple[str, int, int, int, int]:
    """Delete rows matching ``remove``, set ``columns`` to null in rows matching ``blank``, and return a report row."""
    existing_df = table.read(spark)
    flagged_df = _flag_matching_ids(
        _flag_matching_ids(existing_df, remove, "_remove"), blank, "_blank"
    )
    rows_removed, rows_changed = flagged_df.selectExpr(
        "count_if(_remove)", "count_if(_blank AND NOT _remove)"
    ).first()
    if rows_removed or rows_changed:
        masked_cols = {name: when(~col("_blank"), col(name)) for name in columns}
        table.write(
            flagged_df.where("NOT _remove")
            .withColumns(masked_cols)
            .select(*existing_df.columns),
            "overwrite",
        )
    remaining_counts = table.read(spark).agg(count("*"), count_distinct(key)).first()
    return table.name.rpartition(".")[2], rows_removed, rows_changed, *remaining_counts


def _flag_matching_ids(
    df: DataFrame, ids: DataFrame | None, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``ids``, whose only column is the join key."""
    if ids is None:
        return df.withColumn(flag_col, lit(False))
    return lookup(df, ids.withColumn(flag_col, lit(True)), ids.columns[0]).fillna(
        False, flag_col
    )
