WITH texts AS (
    SELECT file_name,
           fields[list_position(header, 'athlete_id')] AS athlete_id,
           fields[list_position(header, 'full_name')] AS full_name,
           fields[list_position(header, 'sex')] AS sex,
           fields[list_position(header, 'birth_year')] AS birth_year,
           fields[list_position(header, 'height')] AS height,
           fields[list_position(header, 'weight')] AS weight,
           fields[list_position(header, 'country')] AS country,
           fields[list_position(header, 'club')] AS club
    FROM upload_rows
    WHERE file_name GLOB 'athletes_*.csv'
      AND list_has_all(header, ['athlete_id', 'full_name', 'sex', 'birth_year', 'height', 'weight'])
      AND list_unique([name FOR name IN header IF name <> ''])
          = len([name FOR name IN header IF name <> ''])
)
SELECT file_name,
       try_cast(regexp_replace(regexp_extract(athlete_id,
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS BIGINT)
           AS athlete_id,
       trim(nullif(COLUMNS('^(full_name|sex)$'), ''), ' '),
       try_cast(regexp_replace(regexp_extract(birth_year,
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS INTEGER)
           AS birth_year,
       try_cast(regexp_extract(height, '^[[:space:]]*(NaN|[+-]?Infinity|'
           || '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS height,
       try_cast(regexp_extract(weight, '^[[:space:]]*(NaN|[+-]?Infinity|'
           || '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS weight,
       trim(nullif(COLUMNS('^(country|club)$'), ''), ' ')
FROM texts
