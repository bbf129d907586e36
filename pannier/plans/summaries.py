"""Summary jobs implemented as SQL scripts. If ``database`` is omitted, a new one is created in the shared folder."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pannier.frames import as_struct, create_small_df
from pannier.operators.script import ScriptFailed, run_sql_script
from pannier.scripts import script_path
from pannier.sources.stores import Warehouse
from pannier.sources.tables import Tables, read_table
from pannier.workspace import create_scratch_database

# With ANSI mode off, invalid casts and division by zero return null, as scripts written for older engines expect.
LENIENT_SQL = {"spark.sql.ansi.enabled": False}

AMOUNT_SUMMARIES = (
    {
        "label": "riders' fares",
        "source_table": "trips",
        "time_column": "started_at",
        "amount_column": "fare",
        "threshold": Decimal("2.00"),
    },
    {
        "label": "cash; -- all",
        "source_table": "payments",
        "time_column": "paid_at",
        "amount_column": "amount",
        "threshold": Decimal("5.00"),
    },
)


def payment_ledger(
    spark: SparkSession, tables: Tables, database: str | None = None
) -> DataFrame:
    """Build the table of daily settled charges and refunds, and return the result of the script's last query."""
    database = database or create_scratch_database(spark, "ledger")
    views = {"payments": read_table(spark, tables, "payments")}
    return run_sql_script(
        spark, script_path("payment_ledger"), database=database, views=views
    )


PAYMENT_LEDGER_SQL = """
SELECT paid_at::DATE AS pay_date, if(amount >= 0, 'charge;in', 'refund;out') AS entry, count(*) AS payments,
       sum(amount)::DECIMAL(18, 2) AS total
FROM (SELECT DISTINCT * FROM payments WHERE status = 'ok' AND amount IS NOT NULL)
GROUP BY ALL
"""


def payment_methods(
    spark: SparkSession, tables: Tables, database: str | None = None
) -> DataFrame:
    """Aggregate attempts, failures and settled amounts by month and payment method to detect failing providers."""
    database = database or create_scratch_database(spark, "methods")
    views = {"payments": read_table(spark, tables, "payments")}
    return run_sql_script(
        spark, script_path("payment_methods"), database=database, views=views
    )


PAYMENT_METHODS_SQL = """
SELECT date_trunc('month', paid_at)::DATE AS month_start, nullif(lower(trim(pay_method, ' ')), '') AS pay_method,
       count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
       coalesce(sum(amount) FILTER (status = 'ok'), 0)::DECIMAL(18, 2) AS settled, failures / attempts AS failure_rate
FROM (SELECT DISTINCT * FROM payments)
GROUP BY 1, 2
"""


def daily_amounts(
    spark: SparkSession, tables: Tables, database: str | None = None
) -> DataFrame:
    """Append daily fare and payment summaries to one table by running a parameterized script once per source."""
    database = database or create_scratch_database(spark, "amounts")
    for args in AMOUNT_SUMMARIES:
        views = {args["source_table"]: read_table(spark, tables, args["source_table"])}
        run_sql_script(
            spark, script_path("daily_amounts"), args, database=database, views=views
        )
    return spark.table(f"{database}.daily_amounts")


DAILY_AMOUNTS_SQL = """
SELECT 'riders'' fares' AS label, started_at::DATE AS on_date, count(*) AS row_count,
       count(*) FILTER (fare > 2) AS rows_above, coalesce(sum(fare), 0)::DECIMAL(18, 2) AS total
FROM (SELECT DISTINCT * FROM trips) GROUP BY ALL
UNION ALL
SELECT 'cash; -- all', paid_at::DATE, count(*), count(*) FILTER (amount > 5), coalesce(sum(amount), 0)::DECIMAL(18, 2)
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
"""


def rider_fare_mix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each rider's birth year and ratio of paid to free trips. The script requires ANSI mode to be off."""
    views = {name: read_table(spark, tables, name) for name in ("riders", "trips")}
    return run_sql_script(
        spark, script_path("rider_fare_mix"), conf=LENIENT_SQL, views=views
    )


RIDER_FARE_MIX_SQL = r"""
SELECT rider_id,
       try_cast(regexp_extract(birth_year, '^[ \t-\r]*([-+]?[0-9]+)([.][0-9]*)?[ \t-\r]*$', 1) AS INT) AS born,
       count(*) FILTER (fare > 0) AS paid_trips, count(*) FILTER (fare = 0) AS free_trips,
       paid_trips / nullif(free_trips, 0) AS paid_per_free
FROM riders LEFT JOIN (SELECT DISTINCT * FROM trips) USING (rider_id)
GROUP BY rider_id, birth_year
"""


def trip_counts_with_repair(
    spark: SparkSession, tables: Tables, database: str | None = None
) -> DataFrame:
    """Run the trip counts script. If it fails and ``day_totals`` is missing, create that table and retry once.

    Returns a log with one row per ``attempt`` and ``table_name``: whether the attempt ``succeeded``, whether the table
    was ``present`` right after it, and its ``row_count``.
    """
    warehouse = Warehouse(database or create_scratch_database(spark, "counts"))
    day_totals = warehouse.table("day_totals")
    views = {"trips": read_table(spark, tables, "trips")}
    log_rows = []

    def run_attempt(attempt_number: int) -> None:
        succeeded = False
        try:
            run_sql_script(
                spark,
                script_path("trip_counts"),
                {"database": warehouse.database},
                views=views,
            )
            succeeded = True
        finally:
            for name in ("bike_totals", "day_totals", "station_totals"):
                table = warehouse.table(name)
                row_count = table.count(spark) if table.exists(spark) else None
                log_rows.append(
                    (attempt_number, name, succeeded, row_count is not None, row_count)
                )

    try:
        run_attempt(1)
    except ScriptFailed:
        if day_totals.exists(spark):
            raise
        day_totals.declare(spark, as_struct("trip_date DATE, trips BIGINT"))
        run_attempt(2)
    schema = "attempt INT, table_name STRING, succeeded BOOLEAN, present BOOLEAN, row_count BIGINT"
    return create_small_df(spark, log_rows, schema)


TRIP_COUNTS_WITH_REPAIR_SQL = """
WITH totals (table_name, n) AS (
    SELECT 'bike_totals', count(*) FROM (SELECT DISTINCT bike_id FROM trips)
    UNION ALL SELECT 'day_totals', count(*) FROM (SELECT DISTINCT started_at::DATE FROM trips)
    UNION ALL SELECT 'station_totals', count(*) FROM (SELECT DISTINCT start_station_id FROM trips)
)
SELECT 1 AS attempt, table_name, false AS succeeded, table_name = 'bike_totals' AS present,
       if(present, n, NULL) AS row_count
FROM totals
UNION ALL SELECT 2, table_name, true, true, n FROM totals
"""
