-- The non-blank lines of all trip files that were moved into the warehouse, and the trips of the well-formed ones.
-- Reads: trip_archive. Calls: the *_field functions of function_database. Leaves: archive_totals.

CREATE TABLE IF NOT EXISTS archive_totals (line_count BIGINT, trips BIGINT) USING parquet;

INSERT OVERWRITE archive_totals
SELECT count(*), count(DISTINCT if(is_well_formed, trip_id, NULL))
FROM (
    SELECT ${function_database}.bigint_field(get(fields, 0)) AS trip_id,
           size(fields) = 10
           AND ${function_database}.int_field(get(fields, 1)) IS NOT NULL
           AND (get(fields, 2) IN ('', r'\N') OR ${function_database}.bigint_field(get(fields, 2)) IS NOT NULL)
           AND (get(fields, 3) IN ('', r'\N') OR ${function_database}.bigint_field(get(fields, 3)) IS NOT NULL)
           AND (get(fields, 4) IN ('', r'\N') OR ${function_database}.bigint_field(get(fields, 4)) IS NOT NULL)
           AND (get(fields, 5) IN ('', r'\N') OR ${function_database}.bigint_field(get(fields, 5)) IS NOT NULL)
           AND (get(fields, 6) IN ('', r'\N') OR ${function_database}.time_field(get(fields, 6)) IS NOT NULL)
           AND (get(fields, 7) IN ('', r'\N') OR ${function_database}.time_field(get(fields, 7)) IS NOT NULL)
           AND (get(fields, 8) IN ('', r'\N') OR ${function_database}.money_field(get(fields, 8)) IS NOT NULL)
           AS is_well_formed
    FROM (SELECT split(trim(TRAILING '\r' FROM line), ',') AS fields FROM trip_archive WHERE line NOT IN ('', '\r'))
);
