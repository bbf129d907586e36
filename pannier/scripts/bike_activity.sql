-- Each bike as the two feeds see it; a bike with trips and no messages has a silent lock.
-- Reads: trip_records, lock_messages. Leaves: bike_activity.

CREATE TABLE IF NOT EXISTS bike_activity (
    bike_id BIGINT, trips BIGINT, messages BIGINT, last_started_at TIMESTAMP_NTZ, last_message_at TIMESTAMP_NTZ
) USING parquet;

INSERT OVERWRITE bike_activity
SELECT bike_id, coalesce(trips, 0) AS trips, coalesce(messages, 0) AS messages, last_started_at, last_message_at
FROM (
    SELECT bike_id, count(DISTINCT trip_id) AS trips, max(started_at) AS last_started_at
    FROM trip_records
    WHERE bike_id IS NOT NULL
    GROUP BY bike_id
)
FULL JOIN (
    SELECT bike_id, count(DISTINCT msg_id) AS messages, max(ts) AS last_message_at
    FROM lock_messages
    GROUP BY bike_id
) USING (bike_id);
