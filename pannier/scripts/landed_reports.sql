-- Usage reports straight from landed files, counting each trip in its latest revision.
-- Reads: landed_trips. Leaves: rpt_hourly_demand, rpt_ride_lengths, rpt_channels.

CREATE TABLE IF NOT EXISTS landed_facts (
    trip_date DATE, hour_of_day INT, ride_length STRING, channel STRING, trips BIGINT, fares DECIMAL(18, 2)
) USING parquet;

INSERT OVERWRITE landed_facts
SELECT CAST(latest.started_at AS DATE) AS trip_date,
       hour(latest.started_at) AS hour_of_day,
       CASE WHEN latest.ended_at - latest.started_at > INTERVAL 60 MINUTES THEN 'over 60 min'
            WHEN latest.ended_at - latest.started_at > INTERVAL 30 MINUTES THEN '30 to 60 min'
            WHEN latest.ended_at - latest.started_at > INTERVAL 10 MINUTES THEN '10 to 30 min'
            WHEN latest.ended_at > latest.started_at THEN 'up to 10 min' END AS ride_length,
       nullif(lower(trim(latest.channel)), '') AS channel,
       count(*) AS trips,
       coalesce(sum(latest.fare), 0) AS fares
FROM (
    SELECT max(struct(revision, rider_id, bike_id, start_station_id, end_station_id,
                      started_at, ended_at, fare, channel)) AS latest
    FROM landed_trips
    WHERE trip_id IS NOT NULL
    GROUP BY trip_id
)
GROUP BY ALL;

CREATE TABLE IF NOT EXISTS rpt_hourly_demand (
    group_key STRING, trips BIGINT, total_fare DECIMAL(18, 2)
) USING parquet;

INSERT OVERWRITE rpt_hourly_demand
SELECT trip_date || ' ' || lpad(hour_of_day, 2, '0'), sum(trips), sum(fares)
FROM landed_facts
GROUP BY ALL;

CREATE TABLE IF NOT EXISTS rpt_ride_lengths LIKE rpt_hourly_demand;

INSERT OVERWRITE rpt_ride_lengths
SELECT ride_length, sum(trips), sum(fares)
FROM landed_facts
GROUP BY ALL;

CREATE TABLE IF NOT EXISTS rpt_channels LIKE rpt_hourly_demand;

INSERT OVERWRITE rpt_channels
SELECT channel, sum(trips), sum(fares)
FROM landed_facts
GROUP BY ALL;
