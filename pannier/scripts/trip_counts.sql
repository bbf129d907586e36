-- Counts trips by bike, day and start station. It can be run again from the top after a failure.
-- Takes: database, which must already hold day_totals. Reads: trips. Leaves: bike_totals, day_totals, station_totals.

USE IDENTIFIER(:database);

DROP TABLE IF EXISTS bike_totals;
CREATE TABLE bike_totals USING parquet AS
SELECT bike_id, count(DISTINCT trip_id) AS trips FROM trips GROUP BY ALL;

INSERT OVERWRITE day_totals
SELECT CAST(started_at AS DATE) AS trip_date, count(DISTINCT trip_id) AS trips FROM trips GROUP BY ALL;

DROP TABLE IF EXISTS station_totals;
CREATE TABLE station_totals USING parquet AS
SELECT start_station_id, count(DISTINCT trip_id) AS trips FROM trips GROUP BY ALL;
