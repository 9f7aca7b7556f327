SELECT 'dim_athlete' AS table_name, athlete_sk AS surrogate_key,
       count(*) AS cnt, count(DISTINCT dim_athlete) AS distinct_rows
FROM dim_athlete GROUP BY ALL HAVING cnt > 1
UNION ALL
SELECT 'dim_games', games_sk, count(*) AS cnt, count(DISTINCT dim_games)
FROM dim_games GROUP BY ALL HAVING cnt > 1
