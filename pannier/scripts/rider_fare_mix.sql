-- Each rider's year of birth and their paid and free trips.
-- Reads: riders, trips. Needs spark.sql.ansi.enabled=false: it expects null from a bad cast and a division by zero.

SELECT rider_id,
       -- The lenient cast would also read '.5' as 0 and skip control characters.
       CAST(regexp_extract(birth_year, r'\A\s*([-+]?[0-9][!-~]*)\s*\z') AS INT) AS born,
       coalesce(paid_trips, 0) AS paid_trips,
       coalesce(free_trips, 0) AS free_trips,
       paid_trips / free_trips AS paid_per_free
FROM riders
LEFT JOIN (
    SELECT rider_id, count_if(fare > 0) AS paid_trips, count_if(fare = 0) AS free_trips
    FROM (SELECT DISTINCT trip_id, rider_id, fare FROM trips WHERE fare >= 0)
    GROUP BY rider_id
) USING (rider_id);
