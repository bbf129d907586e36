-- Events and their value per day and type.
-- Reads: event_records. Leaves: daily_events.

-- Summing decimals keeps the total independent of row order. Values that no such decimal can hold stay out.
CREATE TABLE IF NOT EXISTS daily_events (
    event_date DATE, event_type STRING, n_events BIGINT, total_value DOUBLE
) USING parquet;

INSERT OVERWRITE daily_events
SELECT CAST(ts AS DATE) AS event_date,
       event_type,
       count(*) AS n_events,
       CAST(sum(try_cast(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM event_records
GROUP BY ALL;
