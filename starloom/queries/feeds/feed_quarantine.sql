WITH cells AS (
    SELECT 'athletes' AS feed, * FROM raw_athletes
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (athlete_id, birth_year, height, weight))
    UNION ALL BY NAME
    SELECT 'games' AS feed, * FROM raw_games
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (year, season, city))
    UNION ALL BY NAME
    SELECT 'results' AS feed, * FROM raw_results
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (athlete_id, year, season, city))
),
readings AS (
    SELECT feed, file_name, column_name, raw,
           try_cast(regexp_replace(regexp_extract(raw,
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS BIGINT)
               AS as_bigint,
           try_cast(regexp_extract(raw, '^[[:space:]]*(NaN|[+-]?Infinity|'
               || '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS as_double
    FROM cells
)
SELECT feed, file_name, column_name,
       CASE WHEN raw <> '' THEN 'bad_number' ELSE 'missing_key' END AS reason,
       nullif(raw, '') AS raw_value, count(*) AS row_count
FROM readings
WHERE CASE WHEN coalesce(raw, '') = '' THEN column_name IN ('athlete_id', 'year', 'season', 'city')
           WHEN column_name = 'athlete_id' THEN as_bigint IS NULL
           WHEN column_name IN ('year', 'birth_year') THEN try_cast(as_bigint AS INTEGER) IS NULL
           WHEN column_name IN ('height', 'weight') THEN as_double IS NULL END
GROUP BY ALL
