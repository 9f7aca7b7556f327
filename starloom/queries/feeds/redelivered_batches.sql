WITH lines AS (
    SELECT 'athletes' AS feed, file_name, landed_at,
           [athlete_id, full_name, sex, birth_year, height, weight] AS line
    FROM raw_athletes
    UNION ALL
    SELECT 'games', file_name, landed_at, [year, season, city] FROM raw_games
    UNION ALL
    SELECT 'results', file_name, landed_at, [athlete_id, year, season, city, sport, event, medal]
    FROM raw_results
),
files AS (
    SELECT feed, file_name, min(landed_at) AS landed_at, count(*) AS row_count,
           string_agg(to_json(line), '' ORDER BY line) AS content
    FROM lines GROUP BY feed, file_name
)
SELECT feed, file_name, landed_at, row_count,
       nullif(first(file_name) OVER (PARTITION BY feed, content ORDER BY landed_at, file_name),
              file_name) AS copy_of
FROM files
