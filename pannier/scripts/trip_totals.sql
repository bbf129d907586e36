-- Trips, riders and fares by day, start station and city, counting each trip in its latest revision.
-- Reads: trip_records, stations. Leaves: by_day, by_station, by_city.

-- The three reports share the one shuffle that settles corrections. Ties go to the greatest fields, left to right.
CREATE TABLE IF NOT EXISTS current_trips (
    rider_id BIGINT, start_station_id BIGINT, trip_date DATE, fare DECIMAL(8, 2)
) USING parquet;

INSERT OVERWRITE current_trips
SELECT latest.rider_id, latest.start_station_id, CAST(latest.started_at AS DATE) AS trip_date, latest.fare
FROM (
    SELECT max(struct(revision, rider_id, bike_id, start_station_id, end_station_id,
                      started_at, ended_at, fare, channel)) AS latest
    FROM trip_records
    GROUP BY trip_id
);

CREATE TABLE IF NOT EXISTS by_day (
    group_key STRING, trips BIGINT, riders BIGINT, total_fare DECIMAL(18, 2)
) USING parquet;

INSERT OVERWRITE by_day
SELECT CAST(trip_date AS STRING), count(*), count(DISTINCT rider_id), coalesce(sum(fare), 0)
FROM current_trips
GROUP BY trip_date;

CREATE TABLE IF NOT EXISTS by_station LIKE by_day;

INSERT OVERWRITE by_station
SELECT CAST(start_station_id AS STRING), count(*), count(DISTINCT rider_id), coalesce(sum(fare), 0)
FROM current_trips
GROUP BY start_station_id;

CREATE TABLE IF NOT EXISTS by_city LIKE by_day;

INSERT OVERWRITE by_city
SELECT city, count(*), count(DISTINCT rider_id), coalesce(sum(fare), 0)
FROM current_trips
LEFT JOIN stations ON station_id = start_station_id
GROUP BY city;
