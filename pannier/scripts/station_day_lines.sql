-- How many lines have been delivered per day and start station, and how many different trips they describe.
-- Reads: trip_records. Leaves: station_day_lines.

CREATE TABLE IF NOT EXISTS station_day_lines (
    trip_date DATE, start_station_id BIGINT, line_count BIGINT, trips BIGINT
) USING parquet;

INSERT OVERWRITE station_day_lines
SELECT CAST(started_at AS DATE) AS trip_date,
       start_station_id,
       count(*) AS line_count,
       count(DISTINCT trip_id) AS trips
FROM trip_records
GROUP BY ALL;
