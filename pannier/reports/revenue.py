"""Trip revenue and payment reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from pannier.frames import union_all
from pannier.functions.times import month_start
from pannier.functions.values import sum_amounts
from pannier.operators.timeline import as_of_join
from pannier.sources.tables import Tables, distinct_trips, read_table


def fare_payment_mismatches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return trips whose successful payments, net of refunds, don't match the fare, and payments for unknown trips.

    Trips and payments are unioned and aggregated once, which also deduplicates trips and avoids a join.
    """
    trips = read_table(spark, tables, "trips").select(
        "trip_id", "fare", lit(True).alias("is_known")
    )
    payments = (
        read_table(spark, tables, "payments")
        .where("status = 'ok' AND trip_id IS NOT NULL AND amount IS NOT NULL")
        .select("payment_id", "trip_id", "amount")
        .distinct()
    )
    fare, paid = col("fare"), col("paid")
    issue = (
        when(col("is_known").isNull(), "unknown_trip")
        .when(fare.isNull(), "no_fare")
        .when((fare > 0) & (col("payments") == 0), "unpaid")
        .when(paid < fare, "underpaid")
        .when(paid > fare, "overpaid")
    )
    return (
        union_all([trips, payments])
        .groupBy("trip_id")
        .agg(
            F.max("is_known").alias("is_known"),
            F.max("fare").alias("fare"),
            sum_amounts("amount").alias("paid"),
            count("amount").alias("payments"),
        )
        .select("trip_id", issue.alias("issue"), "fare", "paid", "payments")
        .where("issue IS NOT NULL")
    )


FARE_PAYMENT_MISMATCHES_SQL = """
WITH balances AS (
    SELECT trip_id, received_at IS NOT NULL AS is_known, fare,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS paid, count(amount) AS payments
    FROM (SELECT DISTINCT * FROM trips)
    FULL JOIN (SELECT DISTINCT * FROM payments WHERE status = 'ok' AND trip_id IS NOT NULL AND amount IS NOT NULL)
        USING (trip_id)
    GROUP BY ALL
)
SELECT trip_id,
       CASE WHEN NOT is_known THEN 'unknown_trip' WHEN fare IS NULL THEN 'no_fare'
            WHEN fare > 0 AND payments = 0 THEN 'unpaid' WHEN paid < fare THEN 'underpaid'
            WHEN paid > fare THEN 'overpaid' END AS issue,
       fare, paid, payments
FROM balances
WHERE issue IS NOT NULL
"""


def revenue_by_plan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate trips, distinct riders and fares by month and the rider's plan as of the trip start.

    The plan comes from the rider's latest update at or before that time, and is null if that update is a delete.
    If there is no such update, it falls back to the plan in ``riders``.
    """
    trips = distinct_trips(
        spark, tables, "rider_id", "started_at", "fare", where="started_at IS NOT NULL"
    )
    updates = read_table(spark, tables, "rider_updates").select(
        "rider_id",
        "changed_at",
        "update_id",
        when(col("op") != "D", col("plan_name")).alias("plan_name"),
    )
    raw_trips = read_table(spark, tables, "trips")
    # Pre-aggregate per rider to limit skew in the join with the riders table.
    rider_totals = (
        as_of_join(
            trips,
            updates,
            "rider_id",
            "started_at",
            ["changed_at", "update_id"],
            name="update",
            census=raw_trips,
        )
        .groupBy(
            month_start("started_at").alias("month_start"),
            "rider_id",
            col("update").isNotNull().alias("is_updated"),
            col("update.plan_name").alias("updated_plan"),
        )
        .agg(count("*").alias("trips"), F.sum("fare").alias("fare"))
    )
    effective_plan = when(col("is_updated"), col("updated_plan")).otherwise(
        col("plan_name")
    )
    return (
        rider_totals.join(read_table(spark, tables, "riders"), "rider_id", "left")
        .groupBy("month_start", effective_plan.alias("plan_name"))
        .agg(
            F.sum("trips").alias("trips"),
            count_distinct("rider_id").alias("riders"),
            sum_amounts("fare").alias("total_fare"),
        )
    )


REVENUE_BY_PLAN_SQL = """
WITH planned AS (
    SELECT t.*, CASE WHEN u.op IS NULL THEN r.plan_name WHEN u.op <> 'D' THEN u.plan_name END AS plan_name
    FROM trips t
    LEFT JOIN riders r ON r.rider_id = t.rider_id
    LEFT JOIN rider_updates u ON u.rider_id = t.rider_id AND u.changed_at <= t.started_at
    WHERE t.started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1
)
SELECT date_trunc('month', started_at)::DATE AS month_start, plan_name, count(*) AS trips,
       count(DISTINCT rider_id) AS riders, coalesce(sum(fare), 0)::DECIMAL(18, 2) AS total_fare
FROM planned
GROUP BY 1, 2
"""
