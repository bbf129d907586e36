-- Recomputes the days on which a newly received trip started. The files of all other days are not touched.
-- Takes: received_since. Reads: trips. Changes: station_days.

SET spark.sql.sources.partitionOverwriteMode=dynamic;
-- A day's totals are so small that one task would otherwise be left to write every day's file in turn.
SET spark.sql.adaptive.coalescePartitions.minPartitionSize=1k;

-- The touched days are bounded by the calendar. Broadcasting them filters the trips before any shuffle.
INSERT OVERWRITE station_days
SELECT /*+ REBALANCE(trip_date) */ start_station_id, count(*), coalesce(sum(fare), 0), true, trip_date
FROM (
    SELECT /*+ BROADCAST(touched) */ DISTINCT trip_id, CAST(started_at AS DATE) AS trip_date, start_station_id, fare
    FROM trips
    LEFT SEMI JOIN (
        SELECT DISTINCT CAST(started_at AS DATE) AS touched_date
        FROM trips
        WHERE received_at >= CAST(:received_since AS TIMESTAMP_NTZ)
    ) AS touched ON CAST(started_at AS DATE) <=> touched_date
)
GROUP BY trip_date, start_station_id;
