-- How many lines have been accepted per bike, start date and start station. Repeats count, and null is a group.
-- Reads: trip_records. Leaves: by_bike, by_day, by_station.

CREATE TABLE IF NOT EXISTS by_bike (bike_id BIGINT, line_count BIGINT) USING parquet;

INSERT OVERWRITE by_bike
SELECT bike_id, count(*) FROM trip_records GROUP BY ALL;

CREATE TABLE IF NOT EXISTS by_day (trip_date DATE, line_count BIGINT) USING parquet;

INSERT OVERWRITE by_day
SELECT CAST(started_at AS DATE), count(*) FROM trip_records GROUP BY ALL;

CREATE TABLE IF NOT EXISTS by_station (start_station_id BIGINT, line_count BIGINT) USING parquet;

INSERT OVERWRITE by_station
SELECT start_station_id, count(*) FROM trip_records GROUP BY ALL;
