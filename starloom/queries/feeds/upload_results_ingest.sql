WITH texts AS (
    SELECT file_name,
           fields[list_position(header, 'athlete_id')] AS athlete_id,
           fields[list_position(header, 'year')] AS year,
           fields[list_position(header, 'season')] AS season,
           fields[list_position(header, 'city')] AS city,
           fields[list_position(header, 'sport')] AS sport,
           fields[list_position(header, 'event')] AS event,
           fields[list_position(header, 'medal')] AS medal
    FROM upload_rows
    WHERE file_name GLOB 'results_*.csv'
      AND list_bool_and([
          len([name FOR name IN header IF name = required]) = 1
          FOR required IN ['athlete_id', 'year', 'season', 'city', 'sport', 'event', 'medal']
      ])
)
SELECT file_name,
       try_cast(regexp_replace(regexp_extract(athlete_id,
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS BIGINT)
           AS athlete_id,
       try_cast(regexp_replace(regexp_extract(year,
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS INTEGER)
           AS year,
       trim(nullif(COLUMNS('^(season|city|sport|event|medal)$'), ''), ' ')
FROM texts
