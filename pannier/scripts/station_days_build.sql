-- Builds trips and fares per day and start station from the trips received so far, stored by day.
-- Takes: received_before. Reads: trips. Leaves: station_days.

SET spark.sql.sources.partitionOverwriteMode=static;
-- A day's totals are so small that one task would otherwise be left to write every day's file in turn.
SET spark.sql.adaptive.coalescePartitions.minPartitionSize=1k;

CREATE TABLE IF NOT EXISTS station_days (
    start_station_id BIGINT, trips BIGINT, total_fare DECIMAL(18, 2), refreshed BOOLEAN, trip_date DATE
) USING parquet PARTITIONED BY (trip_date);

INSERT OVERWRITE station_days
SELECT /*+ REBALANCE(trip_date) */ start_station_id, count(*), coalesce(sum(fare), 0), false, trip_date
FROM (
    SELECT DISTINCT trip_id, CAST(started_at AS DATE) AS trip_date, start_station_id, fare
    FROM trips
    WHERE received_at < CAST(:received_before AS TIMESTAMP_NTZ)
)
GROUP BY trip_date, start_station_id;
