-- Where bikes are left, per geohash cell of about 150 metres.
-- Reads: trips. Takes: geohash, the name of the function that gives the cell.

SELECT cell,
       count(*) AS trips,
       count_if(is_stray) AS stray_trips,
       count(DISTINCT bike_id) AS bikes
FROM (
    SELECT DISTINCT trip_id, bike_id, end_station_id IS NULL AS is_stray,
           IDENTIFIER(:geohash)(end_lat, end_lon) AS cell
    FROM trips
    WHERE end_lat BETWEEN -90 AND 90 AND end_lon BETWEEN -180 AND 180
)
GROUP BY cell;
