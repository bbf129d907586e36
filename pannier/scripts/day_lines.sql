-- How many lines have been accepted per start date.
-- Reads: trip_records. Leaves: day_lines.

CREATE TABLE IF NOT EXISTS day_lines (
    trip_date DATE, line_count BIGINT
) USING parquet;

INSERT OVERWRITE day_lines
SELECT CAST(started_at AS DATE) AS trip_date, count(*) AS line_count
FROM trip_records
GROUP BY ALL;
