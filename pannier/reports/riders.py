"""Per-rider reports: RFM value scores and referral chains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_date

from pannier.functions.times import date_of
from pannier.functions.values import sum_amounts
from pannier.operators.graph import trace_roots
from pannier.operators.lookup import lookup
from pannier.operators.percentiles import exact_percentiles
from pannier.sources.tables import Tables, distinct_trips, read_table
from pannier.workspace import materialize

QUINTILES = (20, 40, 60, 80)


def rider_value_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign each rider a quintile score from 1 to 5 for recency, frequency and monetary value (RFM).

    At least 20% of riders fall below a value if and only if it exceeds the 20th percentile, and likewise for the other
    quintiles. Four exact percentile thresholds per metric therefore replace a global ranking of riders.
    """
    is_valid = "rider_id IS NOT NULL AND started_at IS NOT NULL"
    rider_stats = materialize(
        distinct_trips(
            spark,
            tables,
            "rider_id",
            date_of("started_at").alias("trip_date"),
            "fare",
            where=is_valid,
        )
        .groupBy("rider_id")
        .agg(
            F.max("trip_date").alias("last_date"),
            count("*").alias("trips"),
            sum_amounts("fare").alias("total_fare"),
        )
    )
    metrics = {
        "recency_score": unix_date("last_date").cast("long"),
        "frequency_score": col("trips"),
        "spend_score": (col("total_fare") * 100).cast("long"),
    }
    metric_values = rider_stats.withColumns(metrics).unpivot(
        "rider_id", list(metrics), "measure", "value"
    )
    thresholds = {
        row.measure: [row[f"p{percentile}"] for percentile in QUINTILES]
        for row in exact_percentiles(
            metric_values, "measure", "value", QUINTILES
        ).collect()
    }

    def compute_score(metric: str) -> Column:
        return sum(
            (
                (metrics[metric] > threshold).cast("int")
                for threshold in thresholds.get(metric, [])
            ),
            lit(1),
        )

    return rider_stats.withColumns(
        {metric: compute_score(metric) for metric in metrics}
    )


RIDER_VALUE_SCORES_SQL = """
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY trips) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_fare) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT rider_id, max(started_at)::DATE AS last_date, count(*) AS trips,
           coalesce(sum(fare), 0)::DECIMAL(18, 2) AS total_fare
    FROM (SELECT DISTINCT * FROM trips WHERE rider_id IS NOT NULL AND started_at IS NOT NULL)
    GROUP BY rider_id
)
"""


def referral_roots(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the root of each rider's referral tree, the rider's depth and the number of riders in that tree.

    All three are null if the rider's referral chain leads to a cycle.
    """
    roots = trace_roots(
        read_table(spark, tables, "riders").selectExpr(
            "rider_id AS node", "referred_by AS parent"
        )
    )
    riders = roots.selectExpr(
        "node AS rider_id", "root AS root_id", "int(depth) AS depth"
    )
    tree_sizes = riders.groupBy("root_id").agg(count("*").alias("family_size"))
    return lookup(riders, tree_sizes, "root_id").select(*riders.columns, "family_size")


REFERRAL_ROOTS_SQL = """
WITH RECURSIVE reached (rider_id, root_id, depth) AS (
    SELECT rider_id, rider_id, 0 FROM riders r WHERE NOT EXISTS (SELECT 1 FROM riders WHERE rider_id = r.referred_by)
    UNION ALL
    SELECT r.rider_id, root_id, depth + 1 FROM riders r JOIN reached ON r.referred_by = reached.rider_id
)
SELECT rider_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size
FROM riders LEFT JOIN reached USING (rider_id)
"""
