-- Declares a comma-delimited table over trip files that were landed unparsed. The schema applies on reading:
-- a field that is missing or not of its form is null, surplus fields are ignored and no line is rejected.
-- Takes: landing_folder. Calls: the *_field functions of function_database. Leaves: landed_lines, landed_trips.

-- Spark's CSV source would drop lines of spaces and fail on very wide ones, so the files are declared as text.
CREATE TABLE IF NOT EXISTS landed_lines (line STRING)
USING text
OPTIONS (lineSep '\n', recursiveFileLookup 'true')
LOCATION :landing_folder;

REFRESH TABLE landed_lines;

CREATE OR REPLACE VIEW landed_trips AS
SELECT ${function_database}.bigint_field(get(fields, 0)) AS trip_id,
       ${function_database}.int_field(get(fields, 1)) AS revision,
       ${function_database}.bigint_field(get(fields, 2)) AS rider_id,
       ${function_database}.bigint_field(get(fields, 3)) AS bike_id,
       ${function_database}.bigint_field(get(fields, 4)) AS start_station_id,
       ${function_database}.bigint_field(get(fields, 5)) AS end_station_id,
       ${function_database}.time_field(get(fields, 6)) AS started_at,
       ${function_database}.time_field(get(fields, 7)) AS ended_at,
       ${function_database}.money_field(get(fields, 8)) AS fare,
       ${function_database}.text_field(get(fields, 9)) AS channel
FROM (
    SELECT split(trim(TRAILING '\r' FROM line), ',') AS fields
    FROM landed_lines
    WHERE line NOT IN ('', '\r')
);
