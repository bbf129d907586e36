"""Rider plan history as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from pannier.operators.merge import get_max_row_per_key
from pannier.operators.timeline import KeyedTimelines
from pannier.sources.stores import Warehouse
from pannier.sources.tables import Tables, read_table
from pannier.workspace import create_scratch_database


def rider_plan_history(
    spark: SparkSession, tables: Tables, database: str | None = None
) -> DataFrame:
    """Rebuild and return ``rider_plans``: each rider's plan periods, with a null ``valid_to`` for the current plan.

    Timestamp ties use the highest ``update_id``. A delete closes a period; an update with an unchanged plan doesn't.
    """
    is_deleted = col("op") == "D"
    state = struct(
        is_deleted.alias("is_deleted"),
        when(~is_deleted, col("plan_name")).alias("plan_name"),
    )
    updates = read_table(spark, tables, "rider_updates").withColumn("state", state)
    dedup_keys = ["rider_id", "changed_at"]
    states = get_max_row_per_key(
        updates.select(*dedup_keys, "update_id", "state"), dedup_keys
    ).drop("update_id")

    periods = (
        KeyedTimelines.of(states, ["rider_id"], ["changed_at"], census=updates)
        .with_previous("before", col("state"))
        .where("state IS DISTINCT FROM before")
        .with_next("valid_to", col("changed_at"))
        .rows()
        .where("NOT state.is_deleted")
        .selectExpr(
            "rider_id", "state.plan_name", "changed_at AS valid_from", "valid_to"
        )
    )
    table = Warehouse(database or create_scratch_database(spark, "history")).table(
        "rider_plans"
    )
    table.write(periods, "overwrite")
    return table.read(spark)


RIDER_PLAN_HISTORY_SQL = """
WITH decisive AS (
    SELECT * FROM rider_updates
    QUALIFY row_number() OVER (PARTITION BY rider_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    SELECT * FROM decisive
    WINDOW history AS (PARTITION BY rider_id ORDER BY changed_at)
    QUALIFY op = 'D' OR lag(op, 1, 'D') OVER history = 'D' OR lag(plan_name) OVER history IS DISTINCT FROM plan_name
)
SELECT rider_id, plan_name, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY rider_id ORDER BY changed_at) AS valid_to
FROM turns
QUALIFY op <> 'D'
"""
