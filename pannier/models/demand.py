"""Forecast hourly departures for each station.

Most stations have only a few trips a day, too few to estimate their own daily seasonality. The model therefore fits
hourly demand per city as a product of calendar and weather factors, then allocates it to stations by historical share.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    hour,
    lit,
    sequence,
    when,
    zeroifnull,
)

from pannier.frames import union_all
from pannier.functions.times import date_of, hour_start, midnight, timestamp_ntz_lit
from pannier.models import DEFAULT_CUTOFF
from pannier.operators.lookup import lookup
from pannier.operators.merge import get_max_row_per_key
from pannier.sources.tables import Tables, distinct_trips, read_table
from pannier.workspace import materialize

HOUR = timedelta(hours=1)
TEMPERATURE_BAND_C = 4

# Grouping columns for each multiplicative factor, in fitting order. The city baseline is refitted at the end, after
# accounting for weather effects.
FACTORS = (
    ("city",),
    ("is_weekend", "hour_of_day"),
    ("sky",),
    ("temperature_band",),
    ("weekday",),
    ("city",),
)

# Smoothing pseudocounts that shrink factors with little data towards 1 and give stations with no trips a small share.
PRIOR_TRIPS_PER_FACTOR = 10
PRIOR_TRIPS_PER_STATION = 0.5


def station_demand_forecast(
    spark: SparkSession,
    tables: Tables,
    cutoff: datetime = DEFAULT_CUTOFF,
    hours: int = 14 * 24,
) -> DataFrame:
    """Return predicted and actual hourly departures per station for ``hours`` hours from ``cutoff`` (on the hour).

    Training uses only trips before ``cutoff``. Later weather readings serve as a proxy for a weather forecast.
    """
    stations = read_table(spark, tables, "stations").select(
        "station_id", coalesce("city", lit("")).alias("city")
    )
    trips = distinct_trips(
        spark,
        tables,
        col("start_station_id").alias("station_id"),
        hour_start("started_at").alias("hour_start"),
        where=col("started_at") < timestamp_ntz_lit(cutoff + hours * HOUR),
    )
    departures = materialize(
        lookup(trips, stations, "station_id", "inner")
        .groupBy("city", "station_id", "hour_start")
        .agg(count("*").alias("actual"))
    )
    is_training = col("hour_start") < timestamp_ntz_lit(cutoff)
    forecast_hours = explode(
        sequence(
            timestamp_ntz_lit(cutoff),
            timestamp_ntz_lit(cutoff + (hours - 1) * HOUR),
            lit(HOUR),
        )
    )

    history = departures.where(is_training)
    future = stations.select("city").distinct().withColumn("hour_start", forecast_hours)
    city_hours = union_all(
        [_count_hourly_departures(history).where(is_training), future]
    )
    city_demand = _fit_factors(
        _with_features(city_hours, read_table(spark, tables, "weather_readings"))
    )
    return (
        _compute_station_shares(stations, history)
        .withColumn("hour_start", forecast_hours)
        .join(city_demand.where(~is_training), ["city", "hour_start"], "left")
        .join(
            departures.where(~is_training).drop("city"),
            ["station_id", "hour_start"],
            "left",
        )
        .selectExpr(
            "station_id",
            "hour_start",
            "coalesce(actual, 0) AS actual",
            "share * expected AS predicted",
        )
    )


def _count_hourly_departures(history: DataFrame) -> DataFrame:
    """Count departures per city and hour, zero-filling missing hours on days when the city had any departures."""
    days = history.select("city", midnight("hour_start").alias("day")).distinct()
    all_hours = explode(sequence(col("day"), col("day") + 23 * HOUR, lit(HOUR)))
    zero_counts = days.select(
        "city", all_hours.alias("hour_start"), lit(0).alias("actual")
    )
    return (
        union_all([history, zero_counts])
        .groupBy("city", "hour_start")
        .agg(F.sum("actual").alias("observed"))
    )


def _with_features(city_hours: DataFrame, readings: DataFrame) -> DataFrame:
    join_keys = ["city", "hour_start"]
    readings = readings.withColumn("hour_start", hour_start("observed_at"))
    weather = get_max_row_per_key(
        readings.select(*join_keys, "observed_at", "reading_id", "sky", "temp_c"),
        join_keys,
    )
    weekday = F.weekday(date_of("hour_start"))
    return city_hours.join(weather, join_keys, "left").withColumns(
        {
            "weekday": weekday,
            "is_weekend": weekday >= 5,
            "hour_of_day": hour("hour_start"),
            "temperature_band": floor(col("temp_c") / TEMPERATURE_BAND_C),
        }
    )


def _fit_factors(city_hours: DataFrame) -> DataFrame:
    """Apply proportional fitting, scaling each group of hours in turn so that expected trips match observed trips.

    The table has one row per city and hour, regardless of trip volume.
    """

    def compute_smoothed_total(
        values: Column, group_columns: tuple[str, ...]
    ) -> Column:
        # Decimal sums are order-independent, which keeps the forecast deterministic.
        training_values = when(
            col("observed").isNotNull(), values.cast("decimal(28,9)")
        )
        return (
            zeroifnull(
                F.sum(training_values).over(Window.partitionBy(*group_columns))
            ).cast("double")
            + PRIOR_TRIPS_PER_FACTOR
        )

    fitted = city_hours.withColumn("expected", lit(1.0))
    for group_columns in FACTORS:
        factor = compute_smoothed_total(
            col("observed"), group_columns
        ) / compute_smoothed_total(col("expected"), group_columns)
        fitted = fitted.withColumn("expected", col("expected") * factor)
    return fitted.select("city", "hour_start", "expected")


def _compute_station_shares(stations: DataFrame, history: DataFrame) -> DataFrame:
    weight = (zeroifnull(F.sum("actual")) + PRIOR_TRIPS_PER_STATION).alias("weight")
    weights = union_all([stations, history]).groupBy("city", "station_id").agg(weight)
    return weights.withColumn(
        "share", col("weight") / F.sum("weight").over(Window.partitionBy("city"))
    )
